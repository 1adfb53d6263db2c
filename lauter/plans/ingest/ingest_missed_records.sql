WITH {{judged_attempts}},
offers AS (
    SELECT run_id, landed.page AS landed_page, unnest(sound_pages.content ->> '$[*].id') AS id
    FROM sound_pages LEFT JOIN landed USING (run_id, attempt, page)
    WHERE attempt = 1
),
ids AS (
    SELECT run_id, id, count(DISTINCT landed_page) AS n_pages
    FROM offers WHERE id IS NOT NULL GROUP BY ALL
)
SELECT run_id, count(id) AS n_offered,
    count(*) FILTER (n_pages > 0) AS n_landed,
    count(*) FILTER (n_pages = 0) AS n_missed,
    count(*) FILTER (n_pages > 1) AS n_repeated
FROM runs LEFT JOIN ids USING (run_id)
GROUP BY run_id
