SELECT ticket_type AS ticket_type_name, count(*)::DOUBLE AS ticket_count
FROM loaded_tickets
WHERE dated = DATE '2026-06-17' AND ticket_type <> 'all'
GROUP BY ALL
ORDER BY ticket_type_name
