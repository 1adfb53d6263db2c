SELECT id, count(*) AS n_rows, count(DISTINCT original) AS n_raw_versions,
    count(DISTINCT struct_pack({{silver_columns}})) AS n_clean_versions,
    count(DISTINCT struct_pack(country, state)) AS n_locations
FROM (SELECT raw AS original, {{cleaned_columns}} FROM raw_listings AS raw)
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
