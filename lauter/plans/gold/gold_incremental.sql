WITH records AS ({{cleaned_daily_records}}),
batches AS (SELECT DISTINCT arrival_date AS as_of_date FROM records),
current_rows AS (
    SELECT * FROM batches JOIN records ON arrival_date <= as_of_date
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of_date, id ORDER BY fetched_at DESC,
        record_id DESC) = 1
)
SELECT as_of_date, brewery_type, country, state, count(*) AS count FROM current_rows GROUP BY ALL
