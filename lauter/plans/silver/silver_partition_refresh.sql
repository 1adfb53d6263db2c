WITH records AS (
    SELECT *, dense_rank() OVER (ORDER BY fetch_date DESC) AS age FROM ({{cleaned_daily_records}})
),
versions AS (
    SELECT {{silver_columns}}, count(*) FILTER (age = 2) AS n_old,
        count(*) FILTER (age = 1) AS n_new
    FROM records WHERE age <= 2
    GROUP BY ALL
)
SELECT country, state,
    CASE WHEN sum(n_old) = 0 THEN 'added' WHEN sum(n_new) = 0 THEN 'dropped'
         WHEN bool_and(n_old = n_new) THEN 'unchanged' ELSE 'rewritten' END AS action,
    CAST(sum(n_new) AS BIGINT) AS n_rows
FROM versions
GROUP BY country, state
