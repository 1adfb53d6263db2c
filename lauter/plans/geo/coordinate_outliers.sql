WITH entries AS (
    SELECT DISTINCT id, country, state, city, latitude, longitude
    FROM ({{clean_listings}})
    WHERE id IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city <> ''
        AND {{valid_coordinates}}
),
centres AS (
    SELECT country, state, city,
        list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS lat_b,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS lon_b
    FROM entries
    GROUP BY country, state, city
    HAVING count(*) >= 5
),
readings AS (
    SELECT *, {{whole_metres_apart}} AS metres
    FROM (
        SELECT *, unnest(['given', 'swapped', 'mirrored']) AS reading,
            unnest([latitude, longitude, latitude]) AS lat_a,
            unnest([longitude, latitude, -longitude]) AS lon_a
        FROM entries JOIN centres USING (country, state, city)
    )
    WHERE abs(lat_a) <= 90
)
SELECT id, country, state, city, latitude, longitude,
    max(metres) FILTER (reading = 'given') AS distance_m,
    CASE WHEN bool_or(reading = 'swapped' AND metres <= 50000) THEN 'swapped'
         WHEN bool_or(reading = 'mirrored' AND metres <= 50000) THEN 'longitude_sign'
         ELSE 'unknown' END AS cause
FROM readings
GROUP BY ALL
HAVING distance_m > 50000
