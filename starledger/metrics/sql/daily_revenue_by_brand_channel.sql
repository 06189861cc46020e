SELECT dated AS kpi_date, brand AS brand_name, channel AS channel_name, round(sum(net), 2)::DOUBLE AS value
FROM sold_lines
GROUP BY ALL
ORDER BY kpi_date, brand_name, channel_name
