SELECT shipment_mode AS shipment_mode_name, channel AS channel_name,
    count(DISTINCT o.order_id) AS order_count, count(DISTINCT t.order_id) AS orders_with_tickets,
    count(ticket_id) AS ticket_count, avg(created_date - order_date) AS avg_days_to_ticket
FROM shop_orders o
JOIN loaded_customers c ON c.customer_id = o.customer_id
LEFT JOIN loaded_tickets t ON t.order_id = o.order_id
WHERE order_date IN (FROM calendar_days)
GROUP BY ALL
