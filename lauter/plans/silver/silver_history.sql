WITH seen AS (
    SELECT *, struct_pack({{silver_columns}}) AS cleaned
    FROM ({{cleaned_daily_records}})
    WHERE id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id, fetched_at)
),
starts AS (
    SELECT {{silver_columns}}, make_timestamp(epoch_us(fetched_at)) AS valid_from
    FROM seen
    QUALIFY cleaned IS DISTINCT FROM lag(cleaned) OVER (PARTITION BY id ORDER BY fetched_at)
)
SELECT {{silver_columns}}, CAST(row_number() OVER in_order AS INTEGER) AS version,
    valid_from, lead(valid_from) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)
