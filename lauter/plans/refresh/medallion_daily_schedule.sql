WITH {{judged_attempts}},
run_dates AS (SELECT DISTINCT CAST(make_timestamp(epoch_us(started_at)) AS DATE) AS run_date FROM runs),
last_success AS (
    SELECT run_date, feed_id, max((started_at, run_id)) AS turn
    FROM made_attempts JOIN run_dates ON CAST(make_timestamp(epoch_us(started_at)) AS DATE) <= run_date
    WHERE outcome <> 'failed'
    GROUP BY ALL
),
versions AS (
    SELECT run_date, feed_id, 'raw_page=' || page || '_items=' || per_page || '.json' AS file_name,
        content, started_at, run_id, attempt
    FROM landed SEMI JOIN made_attempts USING (run_id, attempt) JOIN last_success USING (feed_id)
    WHERE (started_at, run_id) <= turn
    UNION ALL
    SELECT run_date, feed_id, file_name, content, NULL, NULL, NULL
    FROM bronze_files JOIN last_success USING (feed_id)
),
-- The date travels through the definition of the records in the place of modified_at.
published AS (
    SELECT feed_id, file_name, run_date AS modified_at, content
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY run_date, feed_id, file_name
        ORDER BY started_at DESC NULLS LAST, run_id DESC, attempt DESC) = 1
),
silver AS (
    SELECT modified_at AS run_date, {{cleaned_columns}}
    FROM (WITH bronze_files AS (SELECT * FROM published) {{bronze_records}}) AS raw
)
SELECT run_date,
    CASE WHEN grouping(country) = 1 THEN 'by_type'
        WHEN grouping(brewery_type) = 1 THEN 'by_location'
        ELSE 'by_type_location' END AS view_name,
    brewery_type, country, state, count(*) AS count
FROM silver
GROUP BY run_date, GROUPING SETS ((brewery_type), (country, state), (brewery_type, country, state))
