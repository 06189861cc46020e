WITH pairs(kpi_name, metric) AS (
    VALUES ('revenue_by_segment', 'net_revenue'), ('revenue_by_country', 'net_revenue'),
        ('revenue_by_category', 'net_revenue'), ('revenue_by_channel', 'net_revenue'),
        ('payments_by_method', 'payments_collected'), ('tickets_by_type', 'ticket_count')
)
SELECT whole.grain, whole.period_start, pairs.kpi_name, whole.kpi_value AS total_value,
    coalesce(sum(slice.kpi_value), 0) AS slice_sum, count(slice.label) AS slice_count,
    total_value - slice_sum AS difference
FROM pairs
JOIN kpi_rows whole ON whole.kpi_name = pairs.metric
LEFT JOIN kpi_rows slice
    ON slice.kpi_name = pairs.kpi_name AND slice.label <> 'all'
    AND slice.grain = whole.grain AND slice.period_start = whole.period_start
GROUP BY 1, 2, 3, 4
