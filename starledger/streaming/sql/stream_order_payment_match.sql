SELECT payment_id, order_id, customer_id, order_date, payment_date, payment_amount,
    (payment_date - order_date)::INT AS days_to_pay
FROM payments JOIN shop_orders USING (order_id)
WHERE payment_status = 'paid' AND order_status = 'completed' AND days_to_pay BETWEEN 0 AND 30
