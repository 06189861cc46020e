WITH windows(time_window, newest, oldest) AS (
    VALUES ('today', 0, 0), ('yesterday', 1, 1), ('last_7', 0, 6), ('last_30', 0, 29), ('both', 0, 13)
)
SELECT metric, time_window, sign(m) * ((abs(m) + 5000 * d) // (10000 * d)) / 100 AS value
FROM (
    SELECT metric, time_window, sum(millionths) AS m, greatest(sum(divisor), 1) AS d
    FROM metric_days JOIN windows ON DATE '2026-06-18' - dated BETWEEN newest AND oldest
    GROUP BY ALL
)
