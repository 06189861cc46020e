SELECT dated AS kpi_date, category AS category_name, round(sum(net), 2)::DOUBLE AS value
FROM sold_lines
WHERE category <> 'all'
GROUP BY ALL
ORDER BY kpi_date, category_name
