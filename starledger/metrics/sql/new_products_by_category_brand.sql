SELECT category AS category_name, brand AS brand_name, count(*)::DOUBLE AS value
FROM loaded_products
GROUP BY ALL
ORDER BY category_name, brand_name
