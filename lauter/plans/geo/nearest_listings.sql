WITH {{close_points}}
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, other) AS INTEGER)
    AS neighbour_rank,
    other AS neighbour_id, distance_m
FROM close_pairs
WHERE distance_m <= 5000
QUALIFY neighbour_rank <= 3
