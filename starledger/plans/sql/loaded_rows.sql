-- The rows that load under the default calendar. loads_on is the first calendar end that admits a row.
calendar_days AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-06-18', INTERVAL 1 DAY))::DATE AS dated
),
loaded_customers AS (
    SELECT *, signup_date AS dated, row_number() OVER (ORDER BY customer_id) AS customer_key
    FROM customers
    WHERE signup_date IN (FROM calendar_days)
),
loaded_products AS (
    SELECT *, created_date AS dated, row_number() OVER (ORDER BY product_id) AS product_key
    FROM products
    WHERE created_date IN (FROM calendar_days)
),
priced_items AS (
    SELECT *,
        (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(38, 6) AS gross,
        (quantity::DECIMAL(20, 0) * unit_price * (1 - discount_rate))::DECIMAL(38, 6) AS net
    FROM order_items
),
loaded_lines AS (
    SELECT i.*, o.* EXCLUDE (order_id), order_date AS dated,
        date_trunc('month', order_date)::DATE AS month_start,
        customer_key, signup_date, country, segment, status,
        product_key, product_name, category, brand,
        greatest(order_date, c.dated, p.dated) AS loads_on
    FROM priced_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN loaded_customers c ON c.customer_id = o.customer_id
    JOIN loaded_products p ON p.product_id = i.product_id
    WHERE order_date IN (FROM calendar_days)
),
sold_lines AS (
    FROM loaded_lines WHERE order_status = 'completed'
),
sold_orders AS (
    SELECT order_id, customer_id, segment, dated, month_start,
        count(*) AS line_count, sum(net) AS net, min(loads_on) AS loads_on
    FROM sold_lines
    GROUP BY ALL
),
loaded_payments AS (
    SELECT p.*, payment_date AS dated, c.customer_id, customer_key, status,
        greatest(payment_date, c.dated) AS loads_on
    FROM payments p
    JOIN shop_orders o ON o.order_id = p.order_id
    JOIN loaded_customers c ON c.customer_id = o.customer_id
    WHERE payment_date IN (FROM calendar_days)
),
loaded_tickets AS (
    SELECT t.*, created_date AS dated, customer_key, country, segment, status,
        greatest(created_date, c.dated) AS loads_on
    FROM support_tickets t
    JOIN loaded_customers c ON c.customer_id = t.customer_id
    WHERE created_date IN (FROM calendar_days)
),
source_labels AS (
    SELECT 'country' AS dimension, country AS label, signup_date AS dated FROM customers
    UNION ALL SELECT 'segment', segment, signup_date FROM customers
    UNION ALL SELECT 'category', category, created_date FROM products
    UNION ALL SELECT 'brand', brand, created_date FROM products
    UNION ALL SELECT 'channel', channel, order_date FROM shop_orders
    UNION ALL SELECT 'shipment_mode', shipment_mode, order_date FROM shop_orders
    UNION ALL SELECT 'payment_method', payment_method, payment_date FROM payments
    UNION ALL SELECT 'ticket_type', ticket_type, created_date FROM support_tickets
    UNION ALL SELECT 'priority', priority, created_date FROM support_tickets
),
total_members AS (
    SELECT unnest(['country', 'segment', 'category', 'channel', 'payment_method', 'ticket_type']) AS dimension,
        'all' AS label
),
lookup_labels AS (
    SELECT dimension, label, bool_or(dated IS NULL) AS is_total,
        bool_or(dated IS NULL OR dated <= DATE '2025-03-31') AS in_first_quarter
    FROM (FROM source_labels UNION ALL BY NAME FROM total_members)
    GROUP BY ALL
),
lookup_members AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY is_total DESC, label) AS member_key
    FROM lookup_labels
)
