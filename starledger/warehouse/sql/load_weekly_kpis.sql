SELECT start_key AS week_start_date_key, end_key AS week_end_date_key, * EXCLUDE (grain, start_key, end_key)
FROM keyed_kpi_rows
WHERE grain = 'week'
