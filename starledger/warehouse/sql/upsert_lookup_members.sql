WITH offered(dimension, label) AS (
    FROM (UNPIVOT (SELECT country, segment FROM customer_feed) ON COLUMNS(*))
    UNION FROM (UNPIVOT (SELECT channel, shipment_mode FROM order_feed) ON COLUMNS(*))
    UNION FROM (UNPIVOT (SELECT payment_method FROM payment_feed) ON COLUMNS(*))
    UNION FROM (UNPIVOT (SELECT ticket_type, priority FROM ticket_feed) ON COLUMNS(*))
)
SELECT dimension, label, member_key, false AS is_new FROM lookup_members
UNION ALL
SELECT dimension, label,
    (SELECT count(*) FROM lookup_members m WHERE m.dimension = offered.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY label),
    true
FROM offered ANTI JOIN lookup_members USING (dimension, label)
