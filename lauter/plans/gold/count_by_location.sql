SELECT country, state, count(*) AS count FROM ({{clean_listings}}) GROUP BY ALL
