SELECT *
FROM ({{clean_listings}})
WHERE (country = 'united tarvane' AND state = 'vengoral-zalmo') OR country = 'brünhavia'
    OR country IS NULL
