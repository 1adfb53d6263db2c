WITH records AS ({{cleaned_daily_records}}),
steps AS (
    SELECT fetch_date, lead(fetch_date) OVER (ORDER BY fetch_date) AS next_date
    FROM (SELECT DISTINCT fetch_date FROM records)
),
today AS (
    SELECT * FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetch_date ORDER BY fetched_at DESC,
        record_id DESC) = 1
),
earlier AS (
    SELECT * REPLACE (next_date AS fetch_date)
    FROM today JOIN steps USING (fetch_date) WHERE next_date IS NOT NULL
),
compared AS (
    SELECT fetch_date, id,
        CASE WHEN earlier.id IS NULL THEN 'insert' WHEN today.id IS NULL THEN 'delete'
            ELSE 'update' END AS change,
        concat_ws(',',
            CASE WHEN today.address_1 IS DISTINCT FROM earlier.address_1 THEN 'address_1' END,
            CASE WHEN today.address_2 IS DISTINCT FROM earlier.address_2 THEN 'address_2' END,
            CASE WHEN today.address_3 IS DISTINCT FROM earlier.address_3 THEN 'address_3' END,
            CASE WHEN today.brewery_type IS DISTINCT FROM earlier.brewery_type
                THEN 'brewery_type' END,
            CASE WHEN today.city IS DISTINCT FROM earlier.city THEN 'city' END,
            CASE WHEN today.country IS DISTINCT FROM earlier.country THEN 'country' END,
            CASE WHEN today.latitude IS DISTINCT FROM earlier.latitude THEN 'latitude' END,
            CASE WHEN today.longitude IS DISTINCT FROM earlier.longitude THEN 'longitude' END,
            CASE WHEN today.name IS DISTINCT FROM earlier.name THEN 'name' END,
            CASE WHEN today.phone IS DISTINCT FROM earlier.phone THEN 'phone' END,
            CASE WHEN today.postal_code IS DISTINCT FROM earlier.postal_code THEN 'postal_code' END,
            CASE WHEN today.state IS DISTINCT FROM earlier.state THEN 'state' END,
            CASE WHEN today.website_url IS DISTINCT FROM earlier.website_url THEN 'website_url' END
        ) AS differences
    FROM today FULL JOIN earlier USING (fetch_date, id)
)
SELECT fetch_date, id, change, CASE WHEN change = 'update' THEN differences END AS changed_columns
FROM compared
WHERE change <> 'update' OR differences <> ''
