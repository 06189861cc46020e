SELECT metric, grain, period_start, period_end,
    (row_number() OVER (PARTITION BY metric, grain ORDER BY period_start DESC) - 1)::INT AS periods_ago,
    cents / 100 AS value
FROM metric_periods
WHERE grain <> 'day'
