SELECT * EXCLUDE (street, state_province) FROM raw_listings
