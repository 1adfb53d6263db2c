WITH {{judged_attempts}}
SELECT run_id, attempt, max(page) AS committed_through,
    CAST(coalesce(sum(n_records), 0) AS BIGINT) AS n_records
FROM (SELECT DISTINCT run_id, attempt FROM api_responses SEMI JOIN runs USING (run_id))
LEFT JOIN landed USING (run_id, attempt)
GROUP BY run_id, attempt
