WITH windows(time_window, first_day, last_day) AS (
    VALUES ('last_21', DATE '2026-05-29', DATE '2026-06-18'), ('last_30', DATE '2026-05-20', DATE '2026-06-18'),
        ('offset_3', DATE '2026-06-15', DATE '2026-06-15')
), amounts AS (
    SELECT *, millionths::DECIMAL(30, 0) * 0.000001 AS amount
    FROM metric_days JOIN period_days USING (dated)
    WHERE metric IN ('net_revenue', 'new_customers') AND grain <> 'day'
)
SELECT metric, grain, time_window,
    round(sum(amount) FILTER (period_start BETWEEN first_day AND last_day), 2)::DOUBLE AS rollup_value,
    round(
        sum(amount) FILTER (dated BETWEEN first_day AND last_day AND (event_count > 0 OR metric = 'new_customers')), 2
    )::DOUBLE AS facts_value
FROM amounts, windows
GROUP BY ALL
