SELECT ticket_id, dated AS full_date, customer_id, status AS customer_status, order_id,
    country AS country_code, segment AS segment_name, ticket_type AS ticket_type_name,
    priority AS priority_name, ticket_status
FROM loaded_tickets
