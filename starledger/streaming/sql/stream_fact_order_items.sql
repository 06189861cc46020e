SELECT order_item_id, order_id, order_date, customer_id, product_id, country, segment, category, brand, channel,
    quantity, gross AS gross_revenue, net AS net_revenue, order_status
FROM loaded_lines
