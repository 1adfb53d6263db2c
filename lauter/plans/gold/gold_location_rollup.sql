SELECT CASE grouping(country, state, city) WHEN 7 THEN 'total' WHEN 3 THEN 'country'
    WHEN 1 THEN 'state'
        ELSE 'city' END AS level,
    country, state, city, count(*) AS count, count(DISTINCT id) AS n_ids,
    count(*) FILTER (phone <> '') AS n_with_phone,
    count(*) FILTER (website_url <> '') AS n_with_website
FROM ({{clean_listings}})
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
