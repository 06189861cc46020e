SELECT payment_id, order_id, dated AS full_date, customer_id, status AS customer_status,
    payment_method AS payment_method_name, payment_amount, payment_status
FROM loaded_payments
