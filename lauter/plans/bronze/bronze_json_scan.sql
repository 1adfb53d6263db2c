SELECT feed_id, file_name, {{page_and_size}}, * EXCLUDE (feed_id, file_name, modified_at, position)
FROM ({{bronze_records}})
