WITH monthly AS (
    SELECT dimension, label, month_start, (round(sum(net), 2) * 100)::HUGEINT AS cents
    FROM (UNPIVOT sold_lines ON country, segment, category, brand, channel INTO NAME dimension VALUE label)
    GROUP BY dimension, label, month_start
), dense AS (
    SELECT dimension, label, month_start, coalesce(cents, 0) AS now,
        lag(coalesce(cents, 0)) OVER (PARTITION BY dimension, label ORDER BY month_start) AS earlier
    FROM (
        FROM (SELECT DISTINCT dimension, label FROM monthly),
            (SELECT DISTINCT period_start AS month_start FROM period_days WHERE grain = 'month')
    )
    LEFT JOIN monthly USING (dimension, label, month_start)
)
SELECT dimension, label, month_start, now / 100 AS current_value, earlier / 100 AS previous_value,
    (now - earlier) / 100 AS delta_value,
    sign(now - earlier) * sign(earlier)
        * ((20000 * abs(now - earlier) + abs(earlier)) // nullif(2 * abs(earlier), 0)) / 100 AS delta_pct
FROM dense
