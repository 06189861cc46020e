WITH requests AS (
    FROM metric_requests
    WHERE metric = 'net_revenue' AND compare_to IS NULL AND coalesce(grain, 'day') = 'day'
        AND len(dimensions) > 0
        AND len(dimensions) = len([
            d FOR d IN dimensions IF d IN ('country', 'segment', 'category', 'brand', 'product', 'channel')
        ])
        AND coalesce(trailing_days, 1) > 0 AND coalesce(day_offset, 0) >= 0 AND coalesce(row_limit, 1) > 0
        AND coalesce(order_by_metric, metric) = metric AND coalesce(order_direction, 'desc') IN ('asc', 'desc')
), groups AS (
    SELECT request_id, CASE WHEN aggregate_over_time IS NOT TRUE THEN dated END AS kpi_date,
        [
            CASE d
                WHEN 'country' THEN country WHEN 'segment' THEN segment WHEN 'category' THEN category
                WHEN 'brand' THEN brand WHEN 'product' THEN product_name ELSE channel
            END
            FOR d IN dimensions
        ] AS labels,
        round(sum(net), 2) AS amount
    FROM requests
    JOIN sold_lines ON coalesce(
        DATE '2026-06-18' - dated < trailing_days, DATE '2026-06-18' - dated = day_offset, true
    )
    GROUP BY 1, 2, 3
)
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY
            CASE WHEN order_by_metric IS NOT NULL OR row_limit IS NOT NULL
                THEN if(order_direction = 'asc', amount, -amount)
            END,
            kpi_date, labels
    ) AS position,
    kpi_date, labels, amount::DOUBLE AS value
FROM groups JOIN requests USING (request_id)
WHERE labels <> ['all'] OR dimensions[1] IN ('brand', 'product')
QUALIFY row_limit IS NULL OR position <= row_limit
