WITH contents AS (
    SELECT 'customers' AS table_name, customer_id AS key_value, t::VARCHAR AS content FROM customers t
    UNION ALL SELECT 'products', product_id, t::VARCHAR FROM products t
    UNION ALL SELECT 'shop_orders', order_id, t::VARCHAR FROM shop_orders t
    UNION ALL SELECT 'order_items', order_item_id, t::VARCHAR FROM order_items t
    UNION ALL SELECT 'payments', payment_id, t::VARCHAR FROM payments t
    UNION ALL SELECT 'support_tickets', ticket_id, t::VARCHAR FROM support_tickets t
    UNION ALL SELECT 'customer_feed', customer_id, t::VARCHAR
    FROM (SELECT * EXCLUDE (change_id, changed_at, received_at) FROM customer_feed) t
    UNION ALL SELECT 'order_feed', order_id, t::VARCHAR
    FROM (SELECT * EXCLUDE (change_id, changed_at, received_at) FROM order_feed) t
    UNION ALL SELECT 'payment_feed', payment_id, t::VARCHAR
    FROM (SELECT * EXCLUDE (change_id, changed_at, received_at) FROM payment_feed) t
    UNION ALL SELECT 'ticket_feed', ticket_id, t::VARCHAR
    FROM (SELECT * EXCLUDE (change_id, changed_at, received_at) FROM ticket_feed) t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS variant_count
FROM contents
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
