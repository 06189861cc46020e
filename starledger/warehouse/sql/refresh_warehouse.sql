WITH used AS (
    UNPIVOT (SELECT country, segment FROM loaded_customers) ON COLUMNS(*) INTO NAME dimension VALUE label
), all_used AS (
    FROM used
    UNION ALL FROM (UNPIVOT (SELECT category, brand FROM loaded_products) ON COLUMNS(*))
    UNION ALL FROM (UNPIVOT (SELECT channel, shipment_mode FROM loaded_lines) ON COLUMNS(*))
    UNION ALL FROM (UNPIVOT (SELECT payment_method FROM loaded_payments) ON COLUMNS(*))
    UNION ALL FROM (UNPIVOT (SELECT ticket_type, priority FROM loaded_tickets) ON COLUMNS(*))
)
SELECT dimension, label,
    row_number() OVER (PARTITION BY dimension ORDER BY is_total DESC, in_first_quarter DESC, label) AS member_key,
    if(in_first_quarter, 1, 2) AS added_in,
    coalesce(uses, 0) AS row_count
FROM lookup_labels
LEFT JOIN (SELECT *, count(*) AS uses FROM all_used GROUP BY ALL) USING (dimension, label)
