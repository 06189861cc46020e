SELECT grain, period_start, period_end, kpi_name,
    if(dimension = 'country', label, 'all') AS country_code,
    if(dimension = 'segment', label, 'all') AS segment_name,
    if(dimension = 'category', label, 'all') AS category_name,
    if(dimension = 'channel', label, 'all') AS channel_name,
    if(dimension = 'payment_method', label, 'all') AS payment_method_name,
    if(dimension = 'ticket_type', label, 'all') AS ticket_type_name,
    kpi_value
FROM kpi_rows
