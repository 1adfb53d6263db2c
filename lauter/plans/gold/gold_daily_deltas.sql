WITH counts AS (
    SELECT fetch_date, country, state, count(*) AS n FROM ({{cleaned_daily_records}}) GROUP BY ALL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY)) AS DATE)
        AS fetch_date
    FROM counts
),
dense AS (
    SELECT fetch_date, country, state, max(n) AS count
    FROM (
        SELECT * FROM counts
        UNION ALL
        SELECT *, 0 FROM calendar, (SELECT DISTINCT country, state FROM counts)
    )
    GROUP BY ALL
)
SELECT *, count - lag(count) OVER by_date AS delta,
    avg(count) OVER (by_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
FROM dense
WINDOW by_date AS (PARTITION BY country, state ORDER BY fetch_date)
