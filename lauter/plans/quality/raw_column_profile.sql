WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (longitude, latitude) FROM raw_listings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS n_null,
    CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS n_empty,
    CAST(coalesce(sum(n) FILTER (regexp_matches(value, '[^\x00-\x7F]')), 0) AS BIGINT)
        AS n_non_ascii,
    count(value) AS n_distinct,
    CAST(max(length(value)) AS INTEGER) AS max_length,
    first(value ORDER BY value IS NULL, n DESC, value) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY column_name
