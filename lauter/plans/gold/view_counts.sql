-- The three views of a table that is named silver.
SELECT 'by_type' AS view_name, brewery_type, CAST(NULL AS VARCHAR) AS country,
    CAST(NULL AS VARCHAR) AS state, count(*) AS count
FROM silver GROUP BY brewery_type
UNION ALL
SELECT 'by_location', NULL, country, state, count(*) FROM silver GROUP BY country, state
UNION ALL
SELECT 'by_type_location', brewery_type, country, state, count(*)
FROM silver GROUP BY brewery_type, country, state
