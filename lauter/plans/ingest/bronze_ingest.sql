WITH {{judged_attempts}},
versions AS (
    SELECT feed_id, 'raw_page=' || page || '_items=' || per_page || '.json' AS file_name,
        run_id, n_records, started_at
    FROM landed WHERE attempt = 1
    UNION ALL
    SELECT feed_id, file_name, NULL, len(elements), NULL FROM ({{parsed_files}})
)
SELECT feed_id, file_name, run_id, n_records
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY feed_id, file_name ORDER BY started_at DESC NULLS LAST, run_id DESC) = 1
