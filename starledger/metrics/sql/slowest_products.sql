SELECT product_name, sum(quantity)::DOUBLE AS value
FROM sold_lines
WHERE dated >= DATE '2026-03-21'
GROUP BY ALL
ORDER BY value, product_name LIMIT 25
