SELECT id, coalesce(street, address_1) AS address_1 FROM raw_listings
