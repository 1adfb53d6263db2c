WITH requests AS (
    SELECT CAST(make_timestamp(epoch_us(started_at)) AS DATE) AS run_date,
        coalesce(per_page, 200) AS per_page, elapsed_ms,
        CASE WHEN status IS NULL OR elapsed_ms > 30000 THEN 'timeout'
             WHEN status >= 400 THEN 'error'
             WHEN json_type(CASE WHEN json_valid(body) THEN body END) IS DISTINCT FROM 'ARRAY'
                 THEN 'body'
        END AS failure
    FROM (SELECT DISTINCT * FROM api_responses) JOIN fetch_runs USING (run_id)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY run_date, per_page ORDER BY elapsed_ms) AS at_or_below,
        count(*) OVER (PARTITION BY run_date, per_page) AS total
    FROM requests
)
SELECT run_date, per_page, count(*) AS n_requests,
    count(*) FILTER (failure = 'timeout') AS n_timeouts,
    count(*) FILTER (failure = 'error') AS n_http_errors,
    count(*) FILTER (failure = 'body') AS n_bad_bodies,
    min(elapsed_ms) FILTER (100 * at_or_below >= 50 * total) AS p50_ms,
    min(elapsed_ms) FILTER (100 * at_or_below >= 95 * total) AS p95_ms
FROM ranked
GROUP BY ALL
