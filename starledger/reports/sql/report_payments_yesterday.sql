SELECT payment_method AS payment_method_name, sum(payment_amount)::DOUBLE AS payments_collected
FROM loaded_payments
WHERE payment_status = 'paid' AND dated = DATE '2026-06-17' AND payment_method <> 'all'
GROUP BY ALL
ORDER BY payment_method_name
