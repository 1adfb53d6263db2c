WITH records AS ({{cleaned_daily_records}})
SELECT country, state,
    count(*) FILTER (fetch_date = (SELECT min(fetch_date) FROM records)) AS rows_before,
    count(*) FILTER (fetch_date = (SELECT max(fetch_date) FROM records)) AS rows_after
FROM records
GROUP BY country, state
HAVING rows_before + rows_after > 0
