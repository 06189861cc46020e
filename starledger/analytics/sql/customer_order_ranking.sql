SELECT order_id, customer_id, dated AS order_date, line_count, net AS net_revenue,
    row_number() OVER (PARTITION BY customer_id ORDER BY net DESC, order_id) AS value_rank,
    row_number() OVER (PARTITION BY customer_id ORDER BY dated, order_id) AS order_number
FROM sold_orders
