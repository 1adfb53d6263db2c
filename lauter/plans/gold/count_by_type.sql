SELECT brewery_type, count(*) AS count FROM ({{clean_listings}}) GROUP BY ALL
