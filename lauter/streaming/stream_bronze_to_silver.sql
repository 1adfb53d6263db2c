SELECT feed_id, file_name, {{cleaned_columns}}
FROM ({{bronze_records}}) AS raw
