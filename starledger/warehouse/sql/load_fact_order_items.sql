SELECT row_number() OVER (ORDER BY order_item_id) AS order_item_fact_key, order_item_id, order_id,
    strftime(dated, '%Y%m%d')::INT AS order_date_key, customer_key, product_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'country' AND label = country) AS country_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'segment' AND label = segment) AS segment_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'category' AND label = category) AS category_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'brand' AND label = brand) AS brand_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'channel' AND label = channel) AS channel_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'shipment_mode' AND label = shipment_mode)
        AS shipment_mode_key,
    quantity, unit_price, discount_rate, gross AS gross_revenue, net AS net_revenue, order_status
FROM loaded_lines
