SELECT id,
    regexp_replace(address_1, '\p{Z}+', ' ', 'g') AS address_1,
    regexp_replace(address_2, '\p{Z}+', ' ', 'g') AS address_2,
    regexp_replace(address_3, '\p{Z}+', ' ', 'g') AS address_3
FROM raw_listings
