WITH before_merge AS (
    SELECT order_item_id, order_id, customer_id, order_date, channel, shipment_mode, order_status,
        net AS net_revenue
    FROM loaded_lines
), after_merge AS (
    SELECT order_item_id, order_id, customer_id, order_date, channel, shipment_mode, order_status,
        net AS net_revenue
    FROM priced_items
    JOIN merged_orders USING (order_id)
    JOIN loaded_customers USING (customer_id)
    JOIN loaded_products USING (product_id)
    WHERE order_date IN (FROM calendar_days)
)
SELECT order_item_id,
    if(order_item_id IN (SELECT order_item_id FROM before_merge), 'updated', 'inserted') AS action,
    * EXCLUDE (order_item_id)
FROM (FROM after_merge EXCEPT FROM before_merge)
UNION ALL
SELECT order_item_id, 'deleted', * EXCLUDE (order_item_id)
FROM before_merge ANTI JOIN after_merge USING (order_item_id)
