SELECT * EXCLUDE (feed_id, file_name, modified_at, position) FROM ({{bronze_records}})
