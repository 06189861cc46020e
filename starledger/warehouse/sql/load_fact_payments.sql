SELECT row_number() OVER (ORDER BY payment_id) AS payment_fact_key, payment_id, order_id,
    strftime(dated, '%Y%m%d')::INT AS payment_date_key, customer_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'payment_method' AND label = payment_method)
        AS payment_method_key,
    payment_amount, payment_status
FROM loaded_payments
