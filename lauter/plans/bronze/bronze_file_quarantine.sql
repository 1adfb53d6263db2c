WITH {{typed_fields}},
records AS (
    SELECT feed_id, file_name, position,
        bool_or(in_schema AND json_type NOT IN ('null', 'absent',
            CASE WHEN field_name IN ('longitude', 'latitude') THEN 'number'
                ELSE 'string' END)) AS mistyped,
        bool_or(field_name = 'id' AND json_type IN ('null', 'absent')) AS missing_id
    FROM fields
    GROUP BY ALL
)
SELECT feed_id, file_name,
    CASE WHEN is_blank THEN 'blank' WHEN len(elements) IS NULL THEN 'malformed'
         WHEN len(elements) = 0 THEN 'no_records' WHEN bool_or(mistyped) THEN 'mistyped'
         WHEN bool_or(missing_id) THEN 'missing_id' ELSE 'ok' END AS verdict,
    len(elements) AS n_records,
    CASE WHEN len(elements) >= 0 THEN count(*) FILTER (mistyped OR missing_id) END AS n_bad
FROM files LEFT JOIN records USING (feed_id, file_name)
GROUP BY feed_id, file_name, is_blank, len(elements)
