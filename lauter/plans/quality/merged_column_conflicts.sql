WITH pairs AS (
    SELECT nullif(trim(regexp_replace(lower(country), '[^\p{L}\p{Z}]', '', 'g'), ' '), '')
        AS country,
        unnest(['state', 'address']) AS pair_name,
        unnest([state, street]) AS preferred, unnest([state_province, address_1]) AS fallback
    FROM raw_listings
),
folded AS (
    SELECT *, regexp_replace(lower(preferred), '[^\p{L}\p{N}]', '', 'g') AS preferred_fold,
        regexp_replace(lower(fallback), '[^\p{L}\p{N}]', '', 'g') AS fallback_fold
    FROM pairs
)
SELECT country, pair_name,
    CASE WHEN preferred IS NULL AND fallback IS NULL THEN 'both_null'
         WHEN fallback IS NULL THEN 'only_preferred' WHEN preferred IS NULL THEN 'only_fallback'
         WHEN preferred = fallback THEN 'equal' WHEN preferred_fold = fallback_fold THEN 'same_fold'
         WHEN preferred_fold = '' THEN 'blank_wins' ELSE 'conflict' END AS relation,
    count(*) AS n_rows
FROM folded
GROUP BY ALL
