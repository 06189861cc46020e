SELECT month_start, category AS category_name,
    row_number() OVER (PARTITION BY month_start, category ORDER BY sum(quantity) DESC, product_name)::INT AS position,
    product_name, sum(quantity)::BIGINT AS items_sold
FROM sold_lines
GROUP BY month_start, category, product_name
QUALIFY position <= 5
