-- The winning version of every id in each feed, and the source tables with those applied.
customer_winners AS (
    FROM customer_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
order_winners AS (
    FROM order_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
payment_winners AS (
    FROM payment_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, change_id DESC) = 1
),
ticket_winners AS (
    FROM ticket_feed WHERE COLUMNS(* EXCLUDE (order_id)) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged_customers AS (
    SELECT * EXCLUDE (changed_at, received_at) FROM customer_winners
    UNION ALL BY NAME FROM customers ANTI JOIN customer_winners USING (customer_id)
),
merged_orders AS (
    SELECT * EXCLUDE (changed_at, received_at) FROM order_winners
    UNION ALL BY NAME FROM shop_orders ANTI JOIN order_winners USING (order_id)
),
merged_payments AS (
    SELECT * EXCLUDE (changed_at, received_at) FROM payment_winners
    UNION ALL BY NAME FROM payments ANTI JOIN payment_winners USING (payment_id)
),
merged_tickets AS (
    SELECT * EXCLUDE (changed_at, received_at) FROM ticket_winners
    UNION ALL BY NAME FROM support_tickets ANTI JOIN ticket_winners USING (ticket_id)
)
