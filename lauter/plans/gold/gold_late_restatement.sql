WITH gains AS (
    SELECT arrival_date AS as_of_date, fetch_date,
        CASE WHEN grouping(country) = 1 THEN 'by_type'
            WHEN grouping(brewery_type) = 1 THEN 'by_location'
            ELSE 'by_type_location' END AS view_name,
        brewery_type, country, state, count(*) AS gain
    FROM ({{cleaned_daily_records}})
    GROUP BY arrival_date, fetch_date,
        GROUPING SETS ((brewery_type), (country, state), (brewery_type, country, state))
)
SELECT * EXCLUDE (gain),
    CAST(sum(gain) OVER so_far - gain AS BIGINT) AS count_before,
    CAST(sum(gain) OVER so_far AS BIGINT) AS count_after
FROM gains
WINDOW so_far AS (
    PARTITION BY fetch_date, view_name, brewery_type, country, state ORDER BY as_of_date)
QUALIFY as_of_date > min(as_of_date) OVER (PARTITION BY fetch_date)
