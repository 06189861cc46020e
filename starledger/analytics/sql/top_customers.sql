SELECT row_number() OVER (ORDER BY round(sum(net), 2) DESC, customer_id)::INT AS position,
    customer_id, round(sum(net), 2)::DOUBLE AS net_revenue
FROM sold_lines
GROUP BY customer_id
ORDER BY position LIMIT 10
