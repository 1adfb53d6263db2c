WITH uses AS (
    SELECT id, country, state,
        regexp_replace(regexp_replace(regexp_replace(lower(trim(website_url, ' ')),
            '^https?://', ''), '(?s)[/?#:].*', ''), '^www\.', '') AS host
    FROM ({{clean_listings}})
    WHERE id IS NOT NULL
)
SELECT host, count(DISTINCT id) AS n_ids, count(DISTINCT country || '/' || state) AS n_locations,
    count(DISTINCT country) AS n_countries
FROM uses
WHERE contains(host, '.')
GROUP BY host
HAVING n_ids >= 2
