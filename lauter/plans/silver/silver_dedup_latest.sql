SELECT {{cleaned_columns}}, count(*) OVER (PARTITION BY id) AS n_copies
FROM ({{bronze_records}}) AS raw
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY modified_at DESC, feed_id DESC, file_name DESC, position DESC) = 1
