WITH {{judged_attempts}},
last_success AS (
    SELECT feed_id, max((started_at, run_id)) AS turn
    FROM made_attempts WHERE outcome <> 'failed' GROUP BY feed_id
),
versions AS (
    SELECT feed_id, 'raw_page=' || page || '_items=' || per_page || '.json' AS file_name, content,
        started_at, run_id, attempt
    FROM landed SEMI JOIN made_attempts USING (run_id, attempt) JOIN last_success USING (feed_id)
    WHERE (started_at, run_id) <= turn
    UNION ALL
    SELECT feed_id, file_name, content, NULL, NULL, NULL
    FROM bronze_files SEMI JOIN last_success USING (feed_id)
),
published AS (
    SELECT feed_id, file_name, started_at AS modified_at, content
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, file_name ORDER BY started_at DESC NULLS LAST, run_id DESC,
            attempt DESC) = 1
),
silver AS (WITH bronze_files AS (SELECT * FROM published) {{silver_table}})
{{view_counts}}
