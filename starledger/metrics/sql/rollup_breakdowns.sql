SELECT metric, dimension, label, round(sum(amount), 2)::DOUBLE AS value
FROM slice_events
WHERE dated >= DATE '2026-05-20' AND label <> 'all'
GROUP BY ALL
