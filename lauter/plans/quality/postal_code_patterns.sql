SELECT country, regexp_replace(regexp_replace(postal_code, '[0-9]', '9', 'g'), '\p{L}', 'A', 'g')
    AS pattern,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
    100 * count(*) < sum(count(*)) OVER (PARTITION BY country) AS is_rare,
    min(postal_code) AS example
FROM ({{clean_listings}})
WHERE postal_code IS NOT NULL
GROUP BY country, pattern
