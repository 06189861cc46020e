SELECT category AS category_name, round(sum(net), 2)::DOUBLE AS value
FROM sold_lines
WHERE dated >= DATE '2026-05-20'
GROUP BY ALL
ORDER BY value DESC, category_name
