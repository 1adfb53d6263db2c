SELECT id, coalesce(state, state_province) AS state FROM raw_listings
