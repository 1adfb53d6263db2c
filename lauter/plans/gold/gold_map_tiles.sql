WITH placed AS (
    SELECT zoom, CAST(floor(longitude / degrees) AS INTEGER) AS cell_x,
        CAST(floor(latitude / degrees) AS INTEGER) AS cell_y, latitude, longitude,
        lower(brewery_type) AS type
    FROM raw_listings, (VALUES (0, 8.0), (1, 1.0), (2, 0.125)) AS zooms (zoom, degrees)
    WHERE {{valid_coordinates}}
)
SELECT zoom, cell_x, cell_y, count(*) AS count,
    -- Sums of whole numbers are exact, and by way of text they reach the nearest double.
    sum(floor(latitude * 1e12 + 0.5)::BIGINT)::VARCHAR::DOUBLE / count(*) / 1e12 AS mean_latitude,
    sum(floor(longitude * 1e12 + 0.5)::BIGINT)::VARCHAR::DOUBLE / count(*) / 1e12 AS mean_longitude,
    first(type ORDER BY type IS NULL, of_type DESC, type) AS top_type
FROM (SELECT *, count(*) OVER (PARTITION BY zoom, cell_x, cell_y, type) AS of_type FROM placed)
GROUP BY ALL
