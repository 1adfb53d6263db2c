SELECT fetch_date,
    CASE WHEN grouping(country) = 1 THEN 'by_type'
        WHEN grouping(brewery_type) = 1 THEN 'by_location'
         ELSE 'by_type_location' END AS view_name,
    brewery_type, country, state, count(*) AS count
FROM ({{cleaned_daily_records}})
GROUP BY fetch_date,
    GROUPING SETS ((brewery_type), (country, state), (brewery_type, country, state))
