SELECT dimension, label,
    CASE WHEN in_first_quarter
        THEN row_number() OVER (PARTITION BY dimension, in_first_quarter ORDER BY member_key)
    END AS key_before,
    member_key AS key_after
FROM lookup_members
