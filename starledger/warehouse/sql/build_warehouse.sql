SELECT *,
    CASE WHEN table_name = 'fact_order_items' OR table_name LIKE '%kpis'
        THEN (SELECT coalesce(sum(net), 0) FROM sold_lines)
    END AS net_revenue
FROM table_sizes
