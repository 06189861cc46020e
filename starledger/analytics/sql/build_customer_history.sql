WITH states AS (
    FROM customers
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, received_at) FROM customer_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), differing AS (
    FROM states
    QUALIFY (signup_date, country, segment, status) IS DISTINCT FROM
        lag((signup_date, country, segment, status)) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
), versions AS (
    SELECT customer_id, row_number() OVER in_time AS version, if(version > 1, changed_at, NULL) AS valid_from,
        lead(changed_at) OVER in_time AS valid_to, signup_date, country, segment, status
    FROM differing WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
), owners AS (
    SELECT order_id, customer_id, max(version) AS version
    FROM shop_orders JOIN versions USING (customer_id)
    WHERE order_status = 'completed' AND order_date IN (FROM calendar_days)
        AND (valid_from IS NULL OR epoch(valid_from) < epoch(order_date + 1))
    GROUP BY ALL
), earned AS (
    SELECT customer_id, version, count(DISTINCT order_id) AS order_count, sum(net) AS net
    FROM owners JOIN priced_items USING (order_id) JOIN loaded_products USING (product_id)
    GROUP BY ALL
)
SELECT versions.*, coalesce(order_count, 0) AS completed_orders, coalesce(net, 0) AS net_revenue
FROM versions LEFT JOIN earned USING (customer_id, version)
