SELECT dated AS kpi_date, product_name, sum(gross)::DOUBLE AS value
FROM sold_lines
GROUP BY ALL
ORDER BY value DESC, kpi_date, product_name LIMIT 100
