WITH paths AS (
    SELECT 'fact_order_items' AS fact_table, 'order' AS event, unnest([
        'date', 'customer', 'product', 'country', 'segment', 'category', 'brand', 'channel', 'shipment_mode'
    ]) AS name
    UNION ALL SELECT 'fact_payments', 'payment', unnest(['date', 'customer', 'payment_method'])
    UNION ALL SELECT 'fact_support_tickets', 'created',
        unnest(['date', 'customer', 'country', 'segment', 'ticket_type', 'priority'])
), facts AS (
    SELECT 'fact_order_items' AS fact_table, dated::VARCHAR AS date, customer_id::VARCHAR AS customer,
        product_id::VARCHAR AS product, country, segment, category, brand, channel, shipment_mode
    FROM loaded_lines
    UNION ALL BY NAME SELECT 'fact_payments' AS fact_table, dated::VARCHAR AS date,
        customer_id::VARCHAR AS customer, payment_method
    FROM loaded_payments
    UNION ALL BY NAME SELECT 'fact_support_tickets' AS fact_table, dated::VARCHAR AS date,
        customer_id::VARCHAR AS customer, country, segment, ticket_type, priority
    FROM loaded_tickets
), uses AS (
    SELECT fact_table, name, member, count(*) AS n
    FROM (UNPIVOT facts ON COLUMNS(* EXCLUDE (fact_table)) INTO NAME name VALUE member)
    GROUP BY ALL
)
SELECT fact_table, 'dim_' || name AS dimension_table,
    if(name = 'date', event || '_date_key', name || '_key') AS key_column,
    coalesce(sum(n), 0)::BIGINT AS joined_rows, count(n) AS members_used, coalesce(max(n), 0) AS busiest_rows
FROM paths LEFT JOIN uses USING (fact_table, name)
GROUP BY ALL
