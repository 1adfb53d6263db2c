SELECT country, state, id, count(*) OVER location / least(count(*) OVER location, 10) AS weight
FROM (SELECT DISTINCT country, state, id FROM ({{clean_listings}}) WHERE id IS NOT NULL)
WINDOW location AS (PARTITION BY country, state)
QUALIFY row_number() OVER (location ORDER BY sha256(id)) <= 10
