WITH files AS (
    SELECT feed_id, file_name, elements,
        epoch_us(modified_at) // 86400000000
            = max(epoch_us(modified_at) // 86400000000) OVER (PARTITION BY feed_id) AS is_current
    FROM ({{parsed_files}})
),
ids AS (
    SELECT feed_id, file_name, id, bool_or(is_current) OVER (PARTITION BY feed_id, id) AS covered
    FROM (SELECT DISTINCT feed_id, file_name, is_current, unnest(elements) ->> 'id' AS id
        FROM files)
    WHERE id IS NOT NULL
)
SELECT feed_id, file_name,
    CASE WHEN is_current THEN 'current' WHEN bool_or(NOT covered) THEN 'leftover'
        ELSE 'superseded' END AS status,
    count(id) AS n_ids, count(*) FILTER (NOT covered) AS n_uncovered
FROM files LEFT JOIN ids USING (feed_id, file_name)
GROUP BY feed_id, file_name, is_current
