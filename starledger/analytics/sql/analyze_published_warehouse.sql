WITH sold AS (
    SELECT customer_id, order_date, shipment_mode, brand, category, discount_rate, net
    FROM priced_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
    JOIN products USING (product_id)
    WHERE order_status = 'completed' AND least(order_date, signup_date, created_date) >= DATE '2024-12-01'
        AND greatest(order_date, signup_date, created_date) <= DATE '2026-06-20'
)
SELECT 'top_customers' AS job, customer_id::VARCHAR AS label,
    row_number() OVER (ORDER BY round(sum(net), 2) DESC, customer_id)::INT AS position,
    round(sum(net), 2)::DOUBLE AS value
FROM sold GROUP BY customer_id QUALIFY position <= 10
UNION ALL
SELECT 'top_brand_this_month', brand, row_number() OVER (ORDER BY round(sum(net), 2) DESC, brand)::INT AS position,
    round(sum(net), 2)::DOUBLE
FROM sold WHERE order_date >= DATE '2026-06-01' GROUP BY brand QUALIFY position = 1
UNION ALL
SELECT 'revenue_by_shipment_mode', shipment_mode, row_number() OVER (ORDER BY shipment_mode)::INT,
    round(sum(net), 2)::DOUBLE
FROM sold GROUP BY shipment_mode
UNION ALL
SELECT 'avg_discount_by_category', category, row_number() OVER (ORDER BY category)::INT,
    sum(discount_rate)::DOUBLE / count(*)
FROM sold GROUP BY category
