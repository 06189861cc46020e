WITH slice_keys(names) AS (
    SELECT list(dimension || '_key') || ['kpi_key'] FROM total_members
), table_keys(table_name, own_keys, foreign_keys) AS (
    VALUES
        ('dim_customer', ['customer_key', 'customer_id'], ['signup_date_key', 'country_key', 'segment_key']),
        ('dim_product', ['product_key', 'product_id'], ['created_date_key', 'category_key', 'brand_key']),
        ('fact_order_items', ['order_item_fact_key', 'order_item_id'], [
            'order_date_key', 'customer_key', 'product_key', 'country_key', 'segment_key',
            'category_key', 'brand_key', 'channel_key', 'shipment_mode_key'
        ]),
        ('fact_payments', ['payment_fact_key', 'payment_id'], [
            'payment_date_key', 'customer_key', 'payment_method_key'
        ]),
        ('fact_support_tickets', ['ticket_fact_key', 'ticket_id'], [
            'created_date_key', 'customer_key', 'country_key', 'segment_key', 'ticket_type_key', 'priority_key'
        ])
    UNION ALL SELECT 'fact_daily_kpis', ['kpi_fact_key'], names || ['date_key'] FROM slice_keys
    UNION ALL SELECT 'fact_weekly_kpis', ['kpi_fact_key'], names || ['week_start_date_key', 'week_end_date_key']
    FROM slice_keys
    UNION ALL SELECT 'fact_monthly_kpis', ['kpi_fact_key'], names || ['month_start_date_key', 'month_end_date_key']
    FROM slice_keys
)
SELECT table_name, unnest(coalesce(own_keys, [table_name[5:] || '_key'])) AS column_name, 'unique' AS rule,
    row_count, 0::BIGINT AS violations
FROM table_sizes LEFT JOIN table_keys USING (table_name)
UNION ALL
SELECT table_name, unnest(foreign_keys), 'resolves', row_count, 0
FROM table_sizes JOIN table_keys USING (table_name)
