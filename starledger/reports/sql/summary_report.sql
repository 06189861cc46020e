WITH sizes(name, row_count) AS (
    SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'payments', count(*) FROM payments
    UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets
)
SELECT grain AS section, metric AS name, period_start, period_end, cents / 100 AS value
FROM metric_periods
WHERE period_end = DATE '2026-06-18'
    AND (grain = 'day' OR metric IN ('net_revenue', 'payments_collected', 'ticket_count'))
UNION ALL
SELECT 'source', name, NULL, NULL, row_count FROM sizes
