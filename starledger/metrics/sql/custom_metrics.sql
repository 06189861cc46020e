SELECT 'returned_units' AS metric, brand AS label, sum(quantity)::DOUBLE AS value
FROM loaded_lines WHERE order_status = 'returned' GROUP BY brand
UNION ALL
SELECT 'buyers', channel, count(DISTINCT customer_id) FROM sold_lines GROUP BY channel
UNION ALL
SELECT 'avg_paid', payment_method, sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100
FROM (
    SELECT payment_method, (sum(payment_amount) * 100)::HUGEINT AS cents, count(*) AS n
    FROM loaded_payments WHERE payment_status = 'paid' GROUP BY payment_method
)
UNION ALL
SELECT 'inactive_customers', segment, count(*) FROM loaded_customers WHERE status = 'inactive' GROUP BY segment
