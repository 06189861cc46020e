SELECT 'customers' AS table_name, customer_id AS row_id, 'date' AS reason
FROM customers ANTI JOIN loaded_customers USING (customer_id)
UNION ALL
SELECT 'products', product_id, 'date' FROM products ANTI JOIN loaded_products USING (product_id)
UNION ALL
SELECT 'order_items', order_item_id,
    CASE
        WHEN order_date IS NULL THEN 'order'
        WHEN order_date NOT IN (FROM calendar_days) THEN 'date'
        WHEN customer_id NOT IN (SELECT customer_id FROM loaded_customers) THEN 'customer'
        ELSE 'product'
    END
FROM order_items ANTI JOIN loaded_lines USING (order_item_id) LEFT JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'payments', payment_id,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'order'
        WHEN payment_date NOT IN (FROM calendar_days) THEN 'date'
        ELSE 'customer'
    END
FROM payments ANTI JOIN loaded_payments USING (payment_id)
UNION ALL
SELECT 'support_tickets', ticket_id, if(created_date IN (FROM calendar_days), 'customer', 'date')
FROM support_tickets ANTI JOIN loaded_tickets USING (ticket_id)
