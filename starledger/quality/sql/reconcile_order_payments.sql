WITH due AS (
    SELECT order_id, round(sum(net), 2) AS amount FROM priced_items GROUP BY ALL
), paid AS (
    SELECT order_id, sum(payment_amount) AS amount, count(*) AS times
    FROM payments WHERE payment_status = 'paid' GROUP BY ALL
)
SELECT order_id, coalesce(due.amount, 0) AS due_amount, coalesce(paid.amount, 0) AS paid_amount,
    coalesce(times, 0) AS paid_count, paid_amount - due_amount AS difference
FROM shop_orders LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id)
WHERE order_status = 'completed' AND difference <> 0
