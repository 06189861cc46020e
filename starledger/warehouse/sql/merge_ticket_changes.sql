SELECT ticket_id, customer_id, order_id, created_date, ticket_type, priority, ticket_status,
    change_id IS NOT NULL AS from_feed
FROM merged_tickets
JOIN loaded_customers USING (customer_id)
WHERE created_date IN (FROM calendar_days)
