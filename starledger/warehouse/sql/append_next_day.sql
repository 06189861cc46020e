WITH yesterday AS (
    SELECT metric, grain, period_start, (sum(amount) * 1000000)::HUGEINT AS m, greatest(sum(divisor), 1) AS d
    FROM metric_events JOIN period_days USING (dated)
    WHERE loads_on < DATE '2026-06-18'
    GROUP BY metric, grain, period_start
)
SELECT grain, period_start, period_end, metric,
    CASE WHEN period_start < DATE '2026-06-18'
        THEN coalesce(sign(m) * ((abs(m) + 5000 * d) // (10000 * d)), 0) / 100
    END AS old_value,
    cents / 100 AS new_value
FROM metric_periods LEFT JOIN yesterday USING (metric, grain, period_start)
