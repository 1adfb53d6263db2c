WITH silver AS ({{silver_table}}),
views AS ({{view_counts}})
SELECT 'bronze' AS layer, count(*) AS n_rows,
    CAST(coalesce(sum(len(elements)), 0) AS BIGINT) AS n_records,
    count(*) FILTER (elements IS NULL AND NOT is_blank) AS n_malformed
FROM ({{parsed_files}})
UNION ALL
SELECT 'silver', count(*), count(*), NULL FROM silver
UNION ALL
SELECT view_name, count(count), CAST(coalesce(sum(count), 0) AS BIGINT), NULL
FROM (VALUES ('by_type'), ('by_location'), ('by_type_location')) AS names (view_name)
LEFT JOIN views USING (view_name)
GROUP BY view_name
