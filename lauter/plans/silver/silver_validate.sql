SELECT id, country, state, reasons, reasons = '' AS accepted
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN coalesce(id, '') = '' THEN 'missing_id' END,
        CASE WHEN id <> '' AND count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_id' END,
        CASE WHEN coalesce(name, '') = '' THEN 'missing_name' END,
        CASE WHEN coalesce(brewery_type, '') = '' THEN 'missing_type' END,
        CASE WHEN country IS NULL OR state IS NULL THEN 'missing_location' END,
        CASE WHEN coalesce(latitude, longitude) IS NOT NULL AND NOT {{valid_coordinates}}
            THEN 'bad_coordinates' END) AS reasons
    FROM ({{clean_listings}})
)
