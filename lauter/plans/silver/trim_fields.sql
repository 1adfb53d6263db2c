SELECT id,
    trim(address_1, ' ') AS address_1,
    trim(address_2, ' ') AS address_2,
    trim(address_3, ' ') AS address_3,
    trim(city, ' ') AS city,
    trim(country, ' ') AS country,
    trim(state, ' ') AS state
FROM raw_listings
