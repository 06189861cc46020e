SELECT month_start, country AS country_code, segment AS segment_name, category AS category_name,
    channel AS channel_name, sum(net) AS net_revenue, sum(quantity)::BIGINT AS items_sold,
    count(DISTINCT order_id) AS completed_orders
FROM sold_lines
GROUP BY month_start, CUBE (country, segment, category, channel)
