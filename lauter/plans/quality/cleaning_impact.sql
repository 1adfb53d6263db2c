WITH cells AS (
    SELECT unnest(['brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'country',
        'state', 'phone'])
            AS column_name,
        unnest(originals) AS original,
        unnest([brewery_type, address_1, address_2, address_3, city, country, state, phone])
            AS cleaned
    FROM (
        SELECT [raw.brewery_type, raw.address_1, raw.address_2, raw.address_3, raw.city,
            raw.country,
            raw.state, raw.phone] AS originals, {{cleaned_columns}}
        FROM raw_listings AS raw
    )
)
SELECT column_name,
    count(*) FILTER (original IS DISTINCT FROM cleaned) AS n_changed,
    count(*) FILTER (original IS NULL AND cleaned IS NOT NULL) AS n_filled,
    count(*) FILTER (original <> '' AND coalesce(cleaned, '') = '') AS n_wiped,
    count(DISTINCT original) AS distinct_before, count(DISTINCT cleaned) AS distinct_after
FROM cells
GROUP BY column_name
