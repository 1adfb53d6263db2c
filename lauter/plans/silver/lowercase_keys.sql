SELECT id, lower(brewery_type) AS brewery_type, lower(country) AS country, lower(state) AS state
FROM raw_listings
