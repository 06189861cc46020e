SELECT 'shop_orders' AS table_name, order_id AS row_id, 'customer_id' AS column_name, customer_id AS missing_id
FROM shop_orders ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT 'order_items', order_item_id, 'order_id', order_id FROM order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'order_items', order_item_id, 'product_id', product_id FROM order_items ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'payments', payment_id, 'order_id', order_id FROM payments ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'support_tickets', ticket_id, 'customer_id', customer_id
FROM support_tickets ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT 'support_tickets', ticket_id, 'order_id', order_id
FROM support_tickets ANTI JOIN shop_orders USING (order_id)
WHERE order_id IS NOT NULL
