WITH listings AS (SELECT *, {{valid_coordinates}} AS is_donor FROM ({{clean_listings}})),
centres AS (
    SELECT country, state, city, grouping(city) = 1 AS whole_state,
        list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS latitude,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS longitude
    FROM listings
    WHERE is_donor
    GROUP BY country, state, ROLLUP (city)
)
SELECT id, country, state, city,
    CASE WHEN cities.latitude IS NOT NULL THEN 'city' WHEN states.latitude IS NOT NULL THEN 'state'
         ELSE 'none' END AS filled_from,
    coalesce(cities.latitude, states.latitude) AS latitude,
    coalesce(cities.longitude, states.longitude) AS longitude
FROM listings
LEFT JOIN (SELECT * FROM centres WHERE city <> '') AS cities USING (country, state, city)
LEFT JOIN (SELECT * EXCLUDE (city) FROM centres WHERE whole_state) AS states USING (country, state)
WHERE NOT is_donor
