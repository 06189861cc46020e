WITH stages(stage, last_day) AS (
    VALUES ('after_stop', DATE '2025-03-31'), ('after_restart', DATE '2026-06-18')
), contents AS (
    SELECT 'dim_date' AS table_name, list(dated) AS days FROM calendar_days
    UNION ALL SELECT 'dim_customer', list(dated) FROM loaded_customers
    UNION ALL SELECT 'dim_product', list(dated) FROM loaded_products
    UNION ALL SELECT 'fact_order_items', list(loads_on) FROM loaded_lines
    UNION ALL SELECT 'fact_payments', list(loads_on) FROM loaded_payments
    UNION ALL SELECT 'fact_support_tickets', list(loads_on) FROM loaded_tickets
)
SELECT stage, table_name, coalesce(len([d FOR d IN days IF d <= last_day]), 0) AS row_count
FROM stages, contents
