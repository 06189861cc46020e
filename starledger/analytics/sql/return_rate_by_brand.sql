SELECT month_start, brand AS brand_name,
    count(DISTINCT order_id) FILTER (order_status = 'completed') AS completed_orders,
    count(DISTINCT order_id) FILTER (order_status = 'returned') AS returned_orders,
    coalesce(sum(net) FILTER (order_status = 'returned'), 0) AS returned_revenue,
    returned_orders / count(DISTINCT order_id) AS return_rate
FROM loaded_lines
WHERE order_status IN ('completed', 'returned')
GROUP BY month_start, brand
