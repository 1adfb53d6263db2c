-- The great-circle distance from (lat_a, lon_a) to (lat_b, lon_b).
CAST(floor(0.5 + 2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(lat_b - lat_a) / 2), 2)
    + cos(radians(lat_a)) * cos(radians(lat_b)) * pow(sin(radians(lon_b - lon_a) / 2), 2)
)))) AS BIGINT)
