-- The fields of every export line, and its verdict.
export_layouts(table_name, kinds) AS (
    VALUES
        ('customers', ['integer', 'date', 'text', 'text', 'text']),
        ('products', ['integer', 'date', 'text', 'text', 'text', 'price', 'text']),
        ('shop_orders', ['integer', 'integer', 'date', 'text', 'text', 'text']),
        ('order_items', ['integer', 'integer', 'integer', 'integer', 'price', 'rate']),
        ('payments', ['integer', 'integer', 'date', 'text', 'price', 'text']),
        ('support_tickets', ['integer', 'integer', 'optional', 'date', 'text', 'text', 'text'])
),
export_split AS (
    SELECT line_id, table_name, kinds, string_split(line_text, '|') AS fields
    FROM export_lines LEFT JOIN export_layouts USING (table_name)
),
field_tests AS (
    SELECT line_id,
        bool_or(field = '' AND kind <> 'optional') AS lacks_value,
        bool_and(CASE kind
            WHEN 'text' THEN true
            WHEN 'integer' THEN regexp_full_match(field, '-?[0-9]{1,18}')
            WHEN 'optional' THEN regexp_full_match(field, '(-?[0-9]{1,18})?')
            WHEN 'price' THEN regexp_full_match(field, '-?0{0,8}[0-9]{1,10}(\.[0-9]{1,2})?')
            WHEN 'rate' THEN regexp_full_match(field, '-?0{0,17}[0-9](\.[0-9]{1,4})?')
            ELSE regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND field >= '0001' AND try_cast(field AS DATE) IS NOT NULL
        END) AS well_formed
    FROM (SELECT line_id, unnest(kinds) AS kind, unnest(fields) AS field FROM export_split WHERE len(kinds) = len(fields))
    GROUP BY line_id
),
export_judged AS (
    SELECT line_id, table_name, fields,
        CASE
            WHEN kinds IS NULL THEN 'unknown_table'
            WHEN lacks_value IS NULL THEN 'field_count'
            WHEN lacks_value THEN 'missing_value'
            WHEN NOT well_formed THEN 'bad_value'
        END AS defect,
        CASE WHEN defect IS NULL THEN try_cast(fields[1] AS BIGINT) END AS record_id
    FROM export_split LEFT JOIN field_tests USING (line_id)
),
export_verdicts AS (
    SELECT line_id, table_name, fields,
        coalesce(
            defect, if(line_id = min(line_id) OVER (PARTITION BY table_name, record_id), 'accepted', 'duplicate_key')
        ) AS verdict,
        record_id
    FROM export_judged
)
