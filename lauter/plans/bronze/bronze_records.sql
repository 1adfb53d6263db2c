-- Each raw record in bronze. A malformed file gives one record that is all null.
SELECT feed_id, file_name, modified_at, position,
    e ->> 'id' AS id, e ->> 'name' AS name, e ->> 'brewery_type' AS brewery_type,
    e ->> 'address_1' AS address_1, e ->> 'address_2' AS address_2, e ->> 'address_3' AS address_3,
    e ->> 'city' AS city, e ->> 'state_province' AS state_province,
    e ->> 'postal_code' AS postal_code, e ->> 'country' AS country,
    TRY_CAST(CAST(json_extract(e, 'longitude') AS VARCHAR) AS DOUBLE) AS longitude,
    TRY_CAST(CAST(json_extract(e, 'latitude') AS VARCHAR) AS DOUBLE) AS latitude,
    e ->> 'phone' AS phone, e ->> 'website_url' AS website_url,
    e ->> 'state' AS state, e ->> 'street' AS street
FROM (
    SELECT feed_id, file_name, modified_at,
        unnest(coalesce(elements, [NULL])) AS e, generate_subscripts(elements, 1) AS position
    FROM ({{parsed_files}})
    WHERE NOT is_blank
)
