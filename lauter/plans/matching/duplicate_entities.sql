WITH RECURSIVE listings AS (SELECT * FROM ({{clean_listings}}) WHERE id IS NOT NULL),
claims AS (
    SELECT id, [phone] AS key FROM listings
    WHERE length(phone) >= 7 AND len(list_distinct(string_split(phone, ''))) > 1
    UNION
    SELECT id, [lower(country), lower(state), lower(city), lower(address_1)] FROM listings
    WHERE country <> '' AND state <> '' AND city <> '' AND address_1 <> ''
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM claims AS a JOIN claims AS b USING (key)),
reached (id, other) AS (
    SELECT id, id FROM listings
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, min(other) AS entity_id, count(*) AS entity_size FROM reached GROUP BY id
