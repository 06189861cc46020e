SELECT order_item_id, order_id, dated AS full_date,
    year(dated)::INT AS year, month(dated)::INT AS month, day(dated)::INT AS day,
    customer_id, status AS customer_status, country AS country_code, segment AS segment_name,
    product_id, product_name, category AS category_name, brand AS brand_name,
    channel AS channel_name, shipment_mode AS shipment_mode_name,
    quantity, unit_price, discount_rate, gross AS gross_revenue, net AS net_revenue, order_status
FROM loaded_lines
