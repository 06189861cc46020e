SELECT category AS category_name, sum(discount_rate)::DOUBLE / count(*) AS avg_discount, count(*) AS line_count
FROM sold_lines
GROUP BY ALL
