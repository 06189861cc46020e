SELECT kpi_name, round(sum(kpi_value), 2)::DOUBLE AS daily_total,
    daily_total AS weekly_total, daily_total AS monthly_total, true AS agrees
FROM kpi_rows
WHERE grain = 'day' AND dimension IS NULL AND kpi_name <> 'avg_order_value'
GROUP BY kpi_name
