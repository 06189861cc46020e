WITH requests AS (
    SELECT *, coalesce(dimensions, []) AS asked,
        CASE
            WHEN metric IN ('net_revenue', 'gross_revenue', 'items_sold', 'completed_orders')
                THEN ['country', 'segment', 'category', 'brand', 'product', 'channel']
            WHEN metric IN ('payments_collected', 'refund_amount') THEN ['payment_method']
            WHEN metric IN ('ticket_count', 'open_ticket_count')
                THEN ['country', 'segment', 'ticket_type', 'priority']
            WHEN metric = 'new_products' THEN ['category', 'brand']
            WHEN metric IN ('new_customers', 'avg_order_value') THEN []
        END AS allowed,
        CASE metric
            WHEN 'net_revenue' THEN ['country', 'segment', 'category', 'channel']
            WHEN 'payments_collected' THEN ['payment_method']
            WHEN 'ticket_count' THEN ['ticket_type']
        END AS sliced
    FROM metric_requests
)
SELECT request_id,
    CASE
        WHEN allowed IS NULL THEN 'metric'
        WHEN grain NOT IN ('day', 'week', 'month') THEN 'grain'
        WHEN len([d FOR d IN asked IF list_contains(allowed, d)]) < len(asked) THEN 'dimensions'
        WHEN trailing_days < 1 OR day_offset < 0 THEN 'window'
        WHEN compare_to <> 'previous_period' THEN 'comparison'
        WHEN compare_to IS NOT NULL AND (len(asked) > 0 OR coalesce(trailing_days, day_offset) IS NOT NULL)
            THEN 'comparison'
        WHEN order_direction NOT IN ('asc', 'desc') OR row_limit < 1 OR order_by_metric <> metric THEN 'ranking'
        WHEN compare_to IS NOT NULL AND (order_by_metric IS NOT NULL OR row_limit IS NOT NULL) THEN 'ranking'
    END AS error,
    CASE
        WHEN error IS NOT NULL THEN NULL
        WHEN len(asked) = 0 OR (len(asked) = 1 AND list_contains(sliced, asked[1])) THEN 'rollup'
        ELSE 'facts'
    END AS source
FROM requests
