SELECT *, count / sum(count) OVER (PARTITION BY country, state) AS share,
    count / sum(count) OVER (PARTITION BY country, state)
        / (sum(count) OVER (PARTITION BY brewery_type) / sum(count) OVER ()) AS lift,
    CAST(rank() OVER (PARTITION BY country, state ORDER BY count DESC) AS INTEGER) AS type_rank
FROM ({{count_by_type_location}})
