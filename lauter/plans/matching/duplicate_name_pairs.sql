WITH folded AS (
    SELECT DISTINCT id,
        nullif(regexp_replace(lower(name), '[^\p{L}\p{N}]', '', 'g'), '') AS name,
        nullif(regexp_replace(lower(city), '[^\p{L}\p{N}]', '', 'g'), '') AS city,
        nullif(regexp_replace(lower(country), '[^\p{L}\p{N}]', '', 'g'), '') AS country,
        nullif(regexp_replace(lower(coalesce(state, state_province)), '[^\p{L}\p{N}]', '', 'g'), '')
            AS state
    FROM raw_listings
),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.name AS name_a, b.name AS name_b,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet
    FROM folded AS a JOIN folded AS b USING (country, state, city)
    WHERE a.id < b.id AND abs(length(a.name) - length(b.name)) <= 2
),
-- This levenshtein counts bytes, so each pair is first respelled in ASCII.
measured AS (
    SELECT id_a, id_b, levenshtein(translate(name_a, alphabet, codes),
        translate(name_b, alphabet, codes)) AS edits
    FROM pairs, (SELECT string_agg(chr(CAST(code AS INTEGER)), '') AS codes
        FROM range(1, 128) AS ascii (code))
)
SELECT id_a, id_b, CAST(min(edits) AS INTEGER) AS edits FROM measured WHERE edits <= 2 GROUP BY ALL
