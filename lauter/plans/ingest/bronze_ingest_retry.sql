WITH {{judged_attempts}},
pages AS (
    SELECT run_id, landed.page, arg_max(n_records, attempt) AS n_records
    FROM landed JOIN made_attempts USING (run_id, attempt)
    GROUP BY ALL
),
totals AS (
    SELECT run_id, count(*) AS n_pages, sum(n_records) AS n_records FROM pages GROUP BY run_id
)
SELECT run_id, attempt AS attempts, outcome,
    CAST(CASE WHEN outcome <> 'capped' THEN page END AS INTEGER) AS stop_page,
    coalesce(n_pages, 0) AS n_pages, CAST(coalesce(n_records, 0) AS BIGINT) AS n_records
FROM made_attempts LEFT JOIN totals USING (run_id)
QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id)
