-- Each bronze file with its elements, which are null unless it holds a valid JSON array.
SELECT *, regexp_full_match(content, '\s*') AS is_blank,
    CASE WHEN json_type(valid_json) = 'ARRAY' THEN json_extract(valid_json, '$[*]') END AS elements
FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS valid_json FROM bronze_files)
