SELECT row_number() OVER (ORDER BY round(sum(net), 2) DESC, product_name) AS position,
    product_name, round(sum(net), 2)::DOUBLE AS value
FROM sold_lines
GROUP BY product_name
