SELECT {{cleaned_columns}}
FROM ({{bronze_records}}) AS raw
