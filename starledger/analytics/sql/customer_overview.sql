WITH bought AS (
    SELECT customer_id, count(*) AS order_count, sum(net) AS net, max(dated) AS last_order_date
    FROM sold_orders GROUP BY ALL
), paid AS (
    SELECT customer_id,
        sum(payment_amount) FILTER (payment_status = 'paid') AS collected,
        sum(payment_amount) FILTER (payment_status = 'refunded') AS refunded
    FROM loaded_payments GROUP BY ALL
), asked AS (
    SELECT customer_id, count(*) AS raised, count(*) FILTER (ticket_status = 'open') AS still_open
    FROM loaded_tickets GROUP BY ALL
)
SELECT customer_id, coalesce(order_count, 0) AS completed_orders, coalesce(net, 0) AS net_revenue, last_order_date,
    coalesce(collected, 0) AS payments_collected, coalesce(refunded, 0) AS refund_amount,
    coalesce(raised, 0) AS ticket_count, coalesce(still_open, 0) AS open_ticket_count
FROM loaded_customers
LEFT JOIN bought USING (customer_id)
LEFT JOIN paid USING (customer_id)
LEFT JOIN asked USING (customer_id)
