SELECT dated AS kpi_date, payment_method AS payment_method_name, sum(payment_amount)::DOUBLE AS value
FROM loaded_payments
WHERE payment_status = 'refunded'
GROUP BY ALL
ORDER BY kpi_date, payment_method_name
