SELECT id,
    regexp_replace(address_1, '[^\p{L}\p{Z}\p{Pd}\p{Pi}\p{N}&'',]', '', 'g') AS address_1,
    regexp_replace(address_2, '[^\p{L}\p{Z}\p{Pd}\p{Pi}\p{N}&'',]', '', 'g') AS address_2,
    regexp_replace(address_3, '[^\p{L}\p{Z}\p{Pd}\p{Pi}\p{N}&'',]', '', 'g') AS address_3
FROM raw_listings
