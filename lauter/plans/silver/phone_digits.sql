SELECT id, regexp_replace(phone, '[^\p{N}]', '', 'g') AS phone FROM raw_listings
