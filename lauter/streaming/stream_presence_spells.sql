WITH sightings AS (
    SELECT DISTINCT record_id, id, make_timestamp(epoch_us(fetched_at)) AS seen FROM daily_listings
),
marked AS (
    SELECT *, seen > lag(seen) OVER (PARTITION BY id ORDER BY seen) + INTERVAL 36 HOUR AS is_new
    FROM sightings
    WHERE id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY seen) AS spell FROM marked
)
SELECT id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS n_records,
    (SELECT max(seen) FROM sightings) > max(seen) + INTERVAL 36 HOUR AS ended
FROM numbered
GROUP BY id, spell
