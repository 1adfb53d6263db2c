WITH {{typed_fields}}
SELECT field_name, json_type, in_schema, count(*) AS n_records,
    count(DISTINCT feed_id) AS n_feeds, make_timestamp(epoch_us(min(modified_at))) AS first_seen
FROM fields
GROUP BY ALL
