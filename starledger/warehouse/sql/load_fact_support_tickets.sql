SELECT row_number() OVER (ORDER BY ticket_id) AS ticket_fact_key, ticket_id,
    strftime(dated, '%Y%m%d')::INT AS created_date_key, customer_key, order_id,
    (SELECT member_key FROM lookup_members WHERE dimension = 'country' AND label = country) AS country_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'segment' AND label = segment) AS segment_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'ticket_type' AND label = ticket_type)
        AS ticket_type_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'priority' AND label = priority) AS priority_key,
    ticket_status
FROM loaded_tickets
