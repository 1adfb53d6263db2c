SELECT record_id, fetched_at, arrived_at,
    CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS fetch_date,
    CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_date,
    {{cleaned_columns}}
FROM (SELECT DISTINCT * FROM daily_listings) AS raw
