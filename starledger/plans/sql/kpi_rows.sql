-- Metrics and KPIs per period. Amounts are whole millionths, so that division can round exactly.
period_days AS (
    SELECT grain, dated,
        min(dated) OVER same_period AS period_start, max(dated) OVER same_period AS period_end
    FROM (SELECT unnest(['day', 'week', 'month']) AS grain, dated FROM calendar_days)
    WINDOW same_period AS (PARTITION BY grain, date_trunc(grain, dated))
),
metric_events AS (
    SELECT 'new_customers' AS metric, dated, dated AS loads_on, 1::DECIMAL(38, 6) AS amount, 0 AS divisor
    FROM loaded_customers
    UNION ALL SELECT 'new_products', dated, dated, 1, 0 FROM loaded_products
    UNION ALL SELECT 'gross_revenue', dated, loads_on, gross, 0 FROM sold_lines
    UNION ALL SELECT 'net_revenue', dated, loads_on, net, 0 FROM sold_lines
    UNION ALL SELECT 'items_sold', dated, loads_on, quantity, 0 FROM sold_lines
    UNION ALL SELECT 'completed_orders', dated, loads_on, 1, 0 FROM sold_orders
    UNION ALL SELECT 'avg_order_value', dated, loads_on, net, 0 FROM sold_lines
    UNION ALL SELECT 'avg_order_value', dated, loads_on, 0, 1 FROM sold_orders
    UNION ALL SELECT 'payments_collected', dated, loads_on, payment_amount, 0
    FROM loaded_payments WHERE payment_status = 'paid'
    UNION ALL SELECT 'refund_amount', dated, loads_on, payment_amount, 0
    FROM loaded_payments WHERE payment_status = 'refunded'
    UNION ALL SELECT 'ticket_count', dated, loads_on, 1, 0 FROM loaded_tickets
    UNION ALL SELECT 'open_ticket_count', dated, loads_on, 1, 0
    FROM loaded_tickets WHERE ticket_status = 'open'
),
kpi_names AS (
    SELECT unnest(names) AS kpi_name, generate_subscripts(names, 1) AS kpi_key
    FROM (SELECT [
        'new_customers', 'new_products', 'gross_revenue', 'net_revenue', 'items_sold',
        'completed_orders', 'avg_order_value', 'payments_collected', 'refund_amount', 'ticket_count',
        'open_ticket_count', 'revenue_by_segment', 'revenue_by_country', 'revenue_by_category',
        'revenue_by_channel', 'payments_by_method', 'tickets_by_type'
    ] AS names)
),
metric_days AS (
    SELECT metric, dated, count(amount) AS event_count,
        (coalesce(sum(amount), 0) * 1000000)::HUGEINT AS millionths, coalesce(sum(divisor), 0) AS divisor
    FROM (SELECT kpi_name AS metric, dated FROM kpi_names, calendar_days WHERE kpi_key <= 11)
    LEFT JOIN metric_events USING (metric, dated)
    GROUP BY metric, dated
),
metric_periods AS (
    SELECT metric, grain, period_start, period_end,
        sign(m) * ((2 * abs(m) + d) // (2 * d)) AS millionths,
        sign(m) * ((abs(m) + 5000 * d) // (10000 * d)) AS cents
    FROM (
        SELECT metric, grain, period_start, period_end, sum(millionths) AS m, greatest(sum(divisor), 1) AS d
        FROM metric_days JOIN period_days USING (dated)
        GROUP BY ALL
    )
),
slice_events AS (
    SELECT 'revenue_by_' || dimension AS kpi_name, 'net_revenue' AS metric, dimension, label, dated, net AS amount
    FROM (UNPIVOT sold_lines ON segment, country, category, channel INTO NAME dimension VALUE label)
    UNION ALL
    SELECT 'payments_by_method', 'payments_collected', 'payment_method', payment_method, dated, payment_amount
    FROM loaded_payments WHERE payment_status = 'paid'
    UNION ALL
    SELECT 'tickets_by_type', 'ticket_count', 'ticket_type', ticket_type, dated, 1 FROM loaded_tickets
),
kpi_rows AS (
    SELECT grain, period_start, period_end, kpi_name, dimension, label, sum(amount) AS kpi_value
    FROM slice_events JOIN period_days USING (dated)
    GROUP BY ALL
    UNION ALL
    SELECT grain, period_start, period_end, metric, NULL, 'all', millionths::DECIMAL(30, 0) * 0.000001
    FROM metric_periods
),
keyed_kpi_rows AS (
    SELECT grain, strftime(period_start, '%Y%m%d')::INT AS start_key, strftime(period_end, '%Y%m%d')::INT AS end_key,
        kpi_key,
        if(dimension = 'country', member_key, 1) AS country_key,
        if(dimension = 'segment', member_key, 1) AS segment_key,
        if(dimension = 'category', member_key, 1) AS category_key,
        if(dimension = 'channel', member_key, 1) AS channel_key,
        if(dimension = 'payment_method', member_key, 1) AS payment_method_key,
        if(dimension = 'ticket_type', member_key, 1) AS ticket_type_key,
        kpi_value
    FROM kpi_rows JOIN kpi_names USING (kpi_name) LEFT JOIN lookup_members USING (dimension, label)
),
latest_changes AS (
    SELECT metric, grain, period_start AS current_period_start, earlier_start AS previous_period_start,
        cents / 100 AS current_value, earlier / 100 AS previous_value, (cents - earlier) / 100 AS delta_value,
        sign(cents - earlier) * sign(earlier)
            * ((20000 * abs(cents - earlier) + abs(earlier)) // nullif(2 * abs(earlier), 0)) / 100 AS delta_pct
    FROM (
        SELECT *, lag(cents) OVER in_time AS earlier, lag(period_start) OVER in_time AS earlier_start
        FROM metric_periods
        WINDOW in_time AS (PARTITION BY metric, grain ORDER BY period_start)
    )
    WHERE period_end = DATE '2026-06-18'
),
table_sizes AS (
    SELECT 'dim_' || dimension AS table_name, count(label) AS row_count
    FROM (SELECT dimension FROM total_members UNION ALL SELECT unnest(['brand', 'shipment_mode', 'priority']))
    LEFT JOIN lookup_members USING (dimension)
    GROUP BY dimension
    UNION ALL SELECT 'dim_date', count(*) FROM calendar_days
    UNION ALL SELECT 'dim_kpi', count(*) FROM kpi_names
    UNION ALL SELECT 'dim_customer', count(*) FROM loaded_customers
    UNION ALL SELECT 'dim_product', count(*) FROM loaded_products
    UNION ALL SELECT 'fact_order_items', count(*) FROM loaded_lines
    UNION ALL SELECT 'fact_payments', count(*) FROM loaded_payments
    UNION ALL SELECT 'fact_support_tickets', count(*) FROM loaded_tickets
    UNION ALL SELECT 'fact_daily_kpis', count(*) FROM kpi_rows WHERE grain = 'day'
    UNION ALL SELECT 'fact_weekly_kpis', count(*) FROM kpi_rows WHERE grain = 'week'
    UNION ALL SELECT 'fact_monthly_kpis', count(*) FROM kpi_rows WHERE grain = 'month'
)
