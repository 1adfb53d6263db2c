WITH {{judged_attempts}},
gaps AS ({{bronze_page_gaps}})
SELECT feed_id, 'raw_page=' || page || '_items=' || per_page || '.json' AS file_name,
    run_id, attempt, n_records
FROM sound_pages JOIN runs USING (run_id) JOIN gaps USING (feed_id, per_page)
WHERE n_records > 0 AND page BETWEEN gaps.first_page AND gaps.last_page
QUALIFY row_number() OVER (
    PARTITION BY feed_id, per_page, page ORDER BY started_at DESC, run_id DESC, attempt DESC) = 1
