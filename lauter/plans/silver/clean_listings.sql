SELECT {{cleaned_columns}}
FROM raw_listings AS raw
