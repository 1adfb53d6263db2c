SELECT fetch_date, country,
    count(*) FILTER (arrival_date <= fetch_date) AS n_on_time,
    count(*) FILTER (arrival_date > fetch_date) AS n_late,
    CAST(floor(max(epoch_us(arrived_at) - epoch_us(fetched_at)) / 1000) AS BIGINT) AS max_delay_ms
FROM ({{cleaned_daily_records}})
GROUP BY ALL
