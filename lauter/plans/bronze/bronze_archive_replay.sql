SELECT {{cleaned_columns}},
    CASE WHEN position IS NOT NULL AND written_on < latest_date THEN written_on END AS archive_date
FROM (
    SELECT *, CAST(make_timestamp(epoch_us(modified_at)) AS DATE) AS written_on,
        (SELECT CAST(make_timestamp(epoch_us(max(modified_at))) AS DATE) FROM bronze_files)
            AS latest_date
    FROM ({{bronze_records}})
) AS raw
