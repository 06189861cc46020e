SELECT brand AS brand_name, round(sum(net), 2)::DOUBLE AS net_revenue
FROM sold_lines
WHERE month_start = DATE '2026-06-01'
GROUP BY ALL
ORDER BY net_revenue DESC, brand_name LIMIT 1
