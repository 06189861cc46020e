SELECT period_start AS week_start, segment AS segment_name, priority AS priority_name,
    count(*) AS ticket_count, count(*) FILTER (ticket_status = 'open') AS open_ticket_count
FROM merged_tickets
JOIN loaded_customers USING (customer_id)
JOIN period_days p ON p.dated = created_date AND grain = 'week'
GROUP BY ALL
