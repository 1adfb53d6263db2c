SELECT id,
    regexp_replace(state, '[^\p{L}\p{Z}\p{Pd}\p{Pi}]', '', 'g') AS state,
    regexp_replace(city, '[^\p{L}\p{Z}\p{Pd}\p{Pi}]', '', 'g') AS city
FROM raw_listings
