SELECT payment_id, order_id, customer_id, payment_date, payment_method, payment_amount, payment_status,
    change_id IS NOT NULL AS from_feed
FROM merged_payments
JOIN shop_orders USING (order_id)
JOIN loaded_customers USING (customer_id)
WHERE payment_date IN (FROM calendar_days)
