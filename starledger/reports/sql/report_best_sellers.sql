SELECT product_name, sum(quantity)::DOUBLE AS items_sold
FROM sold_lines
WHERE dated >= DATE '2026-05-20'
GROUP BY ALL
ORDER BY items_sold DESC, product_name LIMIT 10
