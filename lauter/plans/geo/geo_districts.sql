WITH RECURSIVE {{close_points}},
neighbours AS (SELECT id, other FROM close_pairs WHERE distance_m <= 500),
core AS (SELECT id FROM neighbours GROUP BY id HAVING count(*) >= 3),
links AS (
    SELECT * FROM neighbours WHERE id IN (SELECT id FROM core) AND other IN (SELECT id FROM core)
),
reached (id, district_id) AS (
    SELECT id, id FROM core
    UNION
    SELECT other, district_id FROM reached JOIN links USING (id) WHERE district_id < other
),
districts AS (SELECT id, min(district_id) AS district_id FROM reached GROUP BY id),
nearby AS (
    SELECT other AS id, min(district_id) AS district_id
    FROM neighbours JOIN districts USING (id) GROUP BY other
)
SELECT id,
    CASE WHEN districts.id IS NOT NULL THEN 'core' WHEN nearby.id IS NOT NULL THEN 'border'
        ELSE 'alone' END AS role,
    coalesce(districts.district_id, nearby.district_id) AS district_id
FROM points LEFT JOIN districts USING (id) LEFT JOIN nearby USING (id)
