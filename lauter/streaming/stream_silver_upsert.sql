SELECT {{silver_columns}}, make_timestamp(epoch_us(fetched_at)) AS fetched_at, record_id
FROM ({{cleaned_daily_records}})
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1
