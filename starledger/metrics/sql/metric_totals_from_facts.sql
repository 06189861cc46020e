WITH windows(time_window, newest, oldest) AS (
    VALUES ('calendar', 0, 533), ('offset_175', 175, 175)
)
SELECT metric, time_window,
    CASE WHEN happened OR metric NOT IN (
        'gross_revenue', 'net_revenue', 'items_sold', 'payments_collected', 'refund_amount'
    ) THEN sign(m) * ((abs(m) + 5000 * d) // (10000 * d)) / 100 END AS value
FROM (
    SELECT metric, time_window, sum(millionths) AS m, greatest(sum(divisor), 1) AS d,
        sum(event_count) > 0 AS happened
    FROM metric_days JOIN windows ON DATE '2026-06-18' - dated BETWEEN newest AND oldest
    GROUP BY ALL
)
