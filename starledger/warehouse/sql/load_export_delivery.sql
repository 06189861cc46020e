WITH offered AS (
    SELECT table_name, record_id AS id, fields AS f FROM export_verdicts WHERE verdict = 'accepted'
), c AS (
    SELECT customer_id AS id, signup_date AS dated, true AS old FROM customers
    UNION ALL SELECT id, try_cast(f[2] AS DATE), false FROM offered
    WHERE table_name = 'customers' AND id NOT IN (SELECT customer_id FROM customers)
), p AS (
    SELECT product_id AS id, created_date AS dated, true AS old FROM products
    UNION ALL SELECT id, try_cast(f[2] AS DATE), false FROM offered
    WHERE table_name = 'products' AND id NOT IN (SELECT product_id FROM products)
), o AS (
    SELECT order_id AS id, customer_id, order_date AS dated, order_status, true AS old FROM shop_orders
    UNION ALL SELECT id, try_cast(f[2] AS BIGINT), try_cast(f[3] AS DATE), f[6], false FROM offered
    WHERE table_name = 'shop_orders' AND id NOT IN (SELECT order_id FROM shop_orders)
), i AS (
    SELECT order_id, product_id, net, true AS old FROM priced_items
    UNION ALL SELECT try_cast(f[2] AS BIGINT), try_cast(f[3] AS BIGINT),
        try_cast(f[4] AS DECIMAL(20, 0)) * try_cast(f[5] AS DECIMAL(12, 2))
            * (1 - try_cast(f[6] AS DECIMAL(5, 4))),
        false
    FROM offered WHERE table_name = 'order_items' AND id NOT IN (SELECT order_item_id FROM order_items)
), y AS (
    SELECT order_id, payment_date AS dated, true AS old FROM payments
    UNION ALL SELECT try_cast(f[2] AS BIGINT), try_cast(f[3] AS DATE), false FROM offered
    WHERE table_name = 'payments' AND id NOT IN (SELECT payment_id FROM payments)
), t AS (
    SELECT customer_id, created_date AS dated, true AS old FROM support_tickets
    UNION ALL SELECT try_cast(f[2] AS BIGINT), try_cast(f[4] AS DATE), false FROM offered
    WHERE table_name = 'support_tickets' AND id NOT IN (SELECT ticket_id FROM support_tickets)
), candidates AS (
    SELECT 'dim_customer' AS table_name, [dated] AS dates, old, 0::DECIMAL(38, 6) AS net FROM c
    UNION ALL SELECT 'dim_product', [dated], old, 0 FROM p
    UNION ALL SELECT 'fact_order_items', [o.dated, c.dated, p.dated], i.old AND o.old AND c.old AND p.old,
        if(order_status = 'completed', net, 0)
    FROM i JOIN o ON o.id = order_id JOIN c ON c.id = customer_id JOIN p ON p.id = product_id
    UNION ALL SELECT 'fact_payments', [y.dated, c.dated], y.old AND o.old AND c.old, 0
    FROM y JOIN o ON o.id = order_id JOIN c ON c.id = customer_id
    UNION ALL SELECT 'fact_support_tickets', [t.dated, c.dated], t.old AND c.old, 0
    FROM t JOIN c ON c.id = customer_id
)
SELECT table_name, dates[1] AS full_date,
    count(*) FILTER (old AND list_max(dates) <= DATE '2026-06-18') AS rows_before,
    count(*) AS rows_after, sum(net) AS net_revenue
FROM candidates
WHERE list_min(dates) >= DATE '2025-01-01' AND list_max(dates) <= DATE '2026-06-21'
GROUP BY ALL
