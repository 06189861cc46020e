SELECT metric, dated AS kpi_date,
    sign(m7) * ((abs(m7) + 5000 * d7) // (10000 * d7)) / 100 AS value_7d,
    sign(m30) * ((abs(m30) + 5000 * d30) // (10000 * d30)) / 100 AS value_30d
FROM (
    SELECT today.metric, today.dated,
        sum(past.millionths) FILTER (past.dated > today.dated - 7) AS m7,
        greatest(sum(past.divisor) FILTER (past.dated > today.dated - 7), 1) AS d7,
        sum(past.millionths) AS m30, greatest(sum(past.divisor), 1) AS d30
    FROM metric_days today
    JOIN metric_days past ON past.metric = today.metric AND past.dated BETWEEN today.dated - 29 AND today.dated
    GROUP BY today.metric, today.dated
)
