WITH seen AS (
    SELECT * FROM ({{cleaned_daily_records}}) WHERE id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id, fetched_at)
),
steps AS (
    SELECT id, fetch_date, lag(brewery_type) OVER in_order AS from_type, brewery_type AS to_type,
        row_number() OVER in_order AS place
    FROM seen
    WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at)
)
SELECT fetch_date, from_type, to_type, count(*) AS n_transitions, count(DISTINCT id) AS n_ids
FROM steps
WHERE place > 1 AND from_type IS DISTINCT FROM to_type
GROUP BY ALL
