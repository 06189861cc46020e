WITH daily AS (
    SELECT order_date AS dated, sum(gross) AS gross, sum(net) AS net, sum(quantity)::BIGINT AS units,
        count(DISTINCT order_id) AS d, (sum(net) * 1000000)::HUGEINT AS m
    FROM priced_items
    JOIN merged_orders USING (order_id)
    JOIN loaded_customers USING (customer_id)
    JOIN loaded_products USING (product_id)
    WHERE order_status = 'completed'
    GROUP BY order_date
)
SELECT dated AS kpi_date, round(coalesce(gross, 0), 2)::DOUBLE AS gross_revenue,
    round(coalesce(net, 0), 2)::DOUBLE AS net_revenue, coalesce(units, 0) AS items_sold,
    coalesce(d, 0) AS completed_orders,
    coalesce(sign(m) * ((abs(m) + 5000 * d) // (10000 * d)), 0) / 100 AS avg_order_value
FROM calendar_days LEFT JOIN daily USING (dated)
