WITH {{judged_attempts}},
outcomes AS (
    SELECT run_id, feed_id, started_at, arg_max(outcome, attempt) AS outcome
    FROM made_attempts
    GROUP BY ALL
),
counted AS (
    SELECT *, count(*) FILTER (outcome <> 'failed') OVER (
        PARTITION BY feed_id ORDER BY started_at DESC, run_id DESC) AS successes_from_here_on
    FROM outcomes
)
SELECT feed_id, count(*) AS n_runs,
    make_timestamp(epoch_us(max(started_at) FILTER (outcome <> 'failed'))) AS last_success_at,
    first(outcome = 'capped' ORDER BY started_at DESC, run_id DESC) FILTER (outcome <> 'failed')
        AS was_capped,
    count(*) FILTER (successes_from_here_on = 0) AS n_failed_since
FROM counted
GROUP BY feed_id
