WITH lines AS (
    SELECT order_date AS dated, net, 'all' AS net_revenue, segment AS revenue_by_segment,
        country AS revenue_by_country, category AS revenue_by_category, channel AS revenue_by_channel
    FROM priced_items
    JOIN merged_orders USING (order_id)
    JOIN merged_customers USING (customer_id)
    JOIN loaded_products USING (product_id)
    WHERE order_status = 'completed'
        AND order_date IN (FROM calendar_days) AND signup_date IN (FROM calendar_days)
), restated AS (
    SELECT grain, period_start, kpi_name, label, sum(net) AS new_value
    FROM (
        FROM (UNPIVOT lines ON COLUMNS('revenue') INTO NAME kpi_name VALUE label)
        UNION ALL SELECT dated, 0, 'net_revenue', 'all' FROM calendar_days
    )
    JOIN period_days USING (dated)
    GROUP BY ALL
)
SELECT grain, period_start, kpi_name, label, kpi_value AS old_value, new_value
FROM (FROM kpi_rows WHERE kpi_name = 'net_revenue' OR kpi_name LIKE 'revenue_by%')
FULL JOIN restated USING (grain, period_start, kpi_name, label)
WHERE kpi_value IS DISTINCT FROM new_value
