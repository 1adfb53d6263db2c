SELECT id, make_timestamp(epoch_us(fetched_at)) AS first_fetched_at, name, country, state
FROM ({{cleaned_daily_records}}) ANTI JOIN raw_listings USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, record_id) = 1
