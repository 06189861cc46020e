SELECT start_key AS date_key, * EXCLUDE (grain, start_key, end_key)
FROM keyed_kpi_rows
WHERE grain = 'day'
