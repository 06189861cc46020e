WITH filled AS (
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME SELECT 'shop_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_items
    UNION ALL BY NAME SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM payments
    UNION ALL BY NAME
    SELECT 'support_tickets' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (order_id)))
    FROM support_tickets
    UNION ALL BY NAME SELECT 'customer_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customer_feed
    UNION ALL BY NAME SELECT 'order_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_feed
    UNION ALL BY NAME SELECT 'payment_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM payment_feed
    UNION ALL BY NAME
    SELECT 'ticket_feed' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (order_id)))
    FROM ticket_feed
)
SELECT table_name, column_name, row_count, row_count - present AS null_count, row_count = present AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
