WITH files AS (
    SELECT feed_id, {{page_and_size}}, bool_or(elements IS NOT NULL) AS usable
    FROM ({{parsed_files}})
    GROUP BY ALL
),
expected AS (
    SELECT feed_id, per_page, unnest(generate_series(1, max(page))) AS page
    FROM files WHERE per_page IS NOT NULL
    GROUP BY feed_id, per_page
),
unusable AS (
    SELECT *, page - row_number() OVER (PARTITION BY feed_id, per_page ORDER BY page) AS gap
    FROM expected LEFT JOIN files USING (feed_id, per_page, page)
    WHERE usable IS NOT TRUE
)
SELECT feed_id, per_page, CAST(min(page) AS INTEGER) AS first_page,
    CAST(max(page) AS INTEGER) AS last_page,
    count(*) - count(usable) AS n_missing, count(usable) AS n_broken
FROM unusable
GROUP BY feed_id, per_page, gap
