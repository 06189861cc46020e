SELECT dimension, label, round(sum(gross), 2)::DOUBLE AS gross_revenue, round(sum(net), 2)::DOUBLE AS net_revenue,
    sum(quantity)::DOUBLE AS items_sold, count(DISTINCT order_id)::DOUBLE AS completed_orders
FROM (
    UNPIVOT sold_lines ON country, segment, category, brand, product_name AS product, channel
    INTO NAME dimension VALUE label
)
GROUP BY ALL
