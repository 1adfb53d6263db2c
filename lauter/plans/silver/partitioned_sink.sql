SELECT country, state, count(*) AS n_rows FROM ({{clean_listings}}) GROUP BY ALL
