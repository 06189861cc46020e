WITH spelled AS (
    SELECT dimension, label, count(*) AS row_count,
        translate(trim(label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM source_labels
    GROUP BY dimension, label
)
SELECT dimension, label,
    CASE
        WHEN label = 'all' AND dimension IN (SELECT dimension FROM total_members) THEN 'reserved'
        WHEN folded = '' THEN 'blank'
        WHEN count(*) OVER (PARTITION BY dimension, folded) > 1 THEN 'variant'
    END AS problem,
    row_count
FROM spelled
QUALIFY problem IS NOT NULL
