SELECT metric, period_start AS kpi_date, cents / 100 AS value
FROM metric_periods
WHERE grain = 'day' AND period_start >= DATE '2026-06-05'
