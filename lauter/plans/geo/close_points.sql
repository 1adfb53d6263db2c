-- Common tables: one point per id, and all pairs of points under 6 km apart in latitude.
points AS (
    SELECT id, latitude, longitude
    FROM raw_listings
    WHERE id IS NOT NULL AND {{valid_coordinates}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) = 1
),
close_pairs AS (
    SELECT id, other, {{whole_metres_apart}} AS distance_m
    FROM (SELECT id, latitude AS lat_a, longitude AS lon_a FROM points)
    JOIN (SELECT id AS other, latitude AS lat_b, longitude AS lon_b FROM points)
        ON lat_b BETWEEN lat_a - 0.05 AND lat_a + 0.05
    WHERE id <> other
)
