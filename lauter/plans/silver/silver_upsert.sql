WITH stored AS ({{clean_listings}}),
newest AS ({{stream_silver_upsert}})
SELECT *, 'kept' AS action FROM stored ANTI JOIN newest USING (id)
UNION ALL
SELECT {{silver_columns}},
    CASE WHEN id IN (SELECT id FROM stored) THEN 'updated' ELSE 'inserted' END
FROM newest
