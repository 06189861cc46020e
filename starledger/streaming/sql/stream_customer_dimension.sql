SELECT * EXCLUDE (change_id), change_id AS last_change_id
FROM merged_customers
WHERE signup_date IN (FROM calendar_days)
