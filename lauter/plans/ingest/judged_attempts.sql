-- Common tables: the runs, the pages that do not fail, what each attempt lands and how it ends.
runs AS (
    SELECT run_id, feed_id, started_at, coalesce(first_page, 1) AS first_page,
        coalesce(per_page, 200) AS per_page, coalesce(last_page, 50) AS last_page
    FROM fetch_runs
),
sound_pages AS (
    SELECT run_id, attempt, page, content, CAST(json_array_length(content) AS BIGINT) AS n_records
    FROM (
        SELECT DISTINCT run_id, attempt, page, CASE WHEN json_valid(body) THEN body END AS content
        FROM api_responses
        WHERE status < 400 AND elapsed_ms <= 30000
    )
    WHERE json_type(content) = 'ARRAY'
),
landed AS (
    SELECT *
    FROM sound_pages JOIN runs USING (run_id)
    WHERE n_records > 0 AND page BETWEEN first_page AND last_page
    QUALIFY row_number() OVER (PARTITION BY run_id, attempt ORDER BY page) = page - first_page + 1
),
stops AS (
    SELECT runs.*, tries.attempt,
        first_page + (SELECT count(*) FROM landed
                      WHERE landed.run_id = runs.run_id AND landed.attempt = tries.attempt) AS page
    FROM runs, (VALUES (1), (2)) AS tries (attempt)
),
endings AS (
    SELECT stops.*,
        CASE WHEN page > last_page THEN 'capped' WHEN n_records = 0 THEN 'complete'
            ELSE 'failed' END AS outcome
    FROM stops LEFT JOIN sound_pages USING (run_id, attempt, page)
),
made_attempts AS (
    SELECT * FROM endings
    WHERE attempt = 1 OR run_id IN (SELECT run_id
        FROM endings WHERE attempt = 1 AND outcome = 'failed')
)
