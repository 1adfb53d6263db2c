WITH votes AS (
    SELECT *,
        count(*) OVER (PARTITION BY entity_id, name) AS name_votes,
        count(*) OVER (PARTITION BY entity_id, brewery_type) AS brewery_type_votes,
        count(*) OVER (PARTITION BY entity_id, phone) AS phone_votes,
        count(*) OVER (PARTITION BY entity_id, website_url) AS website_url_votes
    FROM (SELECT DISTINCT * FROM ({{clean_listings}})) JOIN ({{duplicate_entities}}) USING (id)
)
SELECT entity_id, count(DISTINCT id) AS n_ids,
    first(name ORDER BY name_votes DESC, name) FILTER (name <> '') AS name,
    first(brewery_type ORDER BY brewery_type_votes DESC, brewery_type) FILTER (brewery_type <> '')
        AS brewery_type,
    first(phone ORDER BY phone_votes DESC, phone) FILTER (phone <> '') AS phone,
    first(website_url ORDER BY website_url_votes DESC, website_url) FILTER (website_url <> '')
        AS website_url
FROM votes
GROUP BY entity_id
