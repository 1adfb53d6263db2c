-- The 14 silver columns, as a select list over a table of raw records that is named raw.
raw.id,
raw.name,
lower(raw.brewery_type) AS brewery_type,
trim(regexp_replace(regexp_replace(coalesce(raw.street, raw.address_1),
    '[^\p{L}\p{Z}\p{Pd}\p{Pi}\p{N}&'',]', '', 'g'), '\p{Z}+', ' ', 'g'), ' ') AS address_1,
trim(regexp_replace(regexp_replace(raw.address_2,
    '[^\p{L}\p{Z}\p{Pd}\p{Pi}\p{N}&'',]', '', 'g'), '\p{Z}+', ' ', 'g'), ' ') AS address_2,
trim(regexp_replace(regexp_replace(raw.address_3,
    '[^\p{L}\p{Z}\p{Pd}\p{Pi}\p{N}&'',]', '', 'g'), '\p{Z}+', ' ', 'g'), ' ') AS address_3,
trim(regexp_replace(raw.city, '[^\p{L}\p{Z}\p{Pd}\p{Pi}]', '', 'g'), ' ') AS city,
raw.postal_code,
raw.longitude,
raw.latitude,
regexp_replace(raw.phone, '[^\p{N}]', '', 'g') AS phone,
raw.website_url,
nullif(trim(regexp_replace(lower(raw.country), '[^\p{L}\p{Z}]', '', 'g'), ' '), '') AS country,
nullif(trim(regexp_replace(coalesce(lower(raw.state), raw.state_province),
    '[^\p{L}\p{Z}\p{Pd}\p{Pi}]', '', 'g'), ' '), '') AS state
