SELECT m.* EXCLUDE (change_id),
    CASE
        WHEN c.customer_id IS NULL THEN 'inserted'
        WHEN (m.signup_date, m.country, m.segment, m.status) = (c.signup_date, c.country, c.segment, c.status)
            THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM merged_customers m LEFT JOIN customers c ON c.customer_id = m.customer_id
