SELECT product_key, product_id, strftime(dated, '%Y%m%d')::INT AS created_date_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'category' AND label = category) AS category_key,
    (SELECT member_key FROM lookup_members WHERE dimension = 'brand' AND label = brand) AS brand_key,
    product_name, base_price, product_status
FROM loaded_products
