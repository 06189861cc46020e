SELECT * EXCLUDE (metric, grain) FROM latest_changes WHERE metric = 'net_revenue' AND grain = 'week'
