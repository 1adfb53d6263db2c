SELECT country, state,
    CAST(row_number() OVER (PARTITION BY country, state ORDER BY n_ids DESC, city) AS INTEGER)
        AS city_rank,
    city, n_ids
FROM (
    SELECT country, state, city, count(DISTINCT id) AS n_ids
    FROM ({{clean_listings}})
    WHERE id IS NOT NULL AND city <> ''
    GROUP BY ALL
)
QUALIFY city_rank <= 3
