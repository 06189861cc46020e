SELECT country AS country_code, category AS category_name, brand AS brand_name,
    count(DISTINCT order_id)::DOUBLE AS value
FROM sold_lines
GROUP BY ALL
ORDER BY country_code, category_name, brand_name
