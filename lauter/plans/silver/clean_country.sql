SELECT id, regexp_replace(country, '[^\p{L}\p{Z}]', '', 'g') AS country FROM raw_listings
