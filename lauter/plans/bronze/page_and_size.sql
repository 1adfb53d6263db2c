TRY_CAST(regexp_extract(file_name, '^raw_page=(\d+)_items=(\d+)\.json$', 1) AS INTEGER) AS page,
TRY_CAST(regexp_extract(file_name, '^raw_page=(\d+)_items=(\d+)\.json$', 2) AS INTEGER) AS per_page
