SELECT metric, dimension, label, count(*)::DOUBLE AS value
FROM (UNPIVOT loaded_tickets ON country, segment, ticket_type, priority INTO NAME dimension VALUE label)
JOIN (VALUES ('ticket_count'), ('open_ticket_count')) metrics(metric)
    ON metric = 'ticket_count' OR ticket_status = 'open'
GROUP BY ALL
