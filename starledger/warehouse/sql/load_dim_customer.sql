SELECT customer_key, customer_id, strftime(dated, '%Y%m%d')::INT AS signup_date_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'country' AND label = country) AS country_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'segment' AND label = segment) AS segment_key,
    status AS customer_status
FROM loaded_customers
