-- Common tables: the schema's fields, and every top-level field of every object with its JSON type.
files AS ({{parsed_files}}),
schema_fields AS (
    SELECT unnest(['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city',
        'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone', 'website_url',
        'state', 'street']) AS field_name
),
objects AS (
    SELECT feed_id, file_name, modified_at, unnest(elements) AS e,
        generate_subscripts(elements, 1) AS position
    FROM files
),
fields AS (
    SELECT * EXCLUDE (e), field_name IN (SELECT field_name FROM schema_fields) AS in_schema,
        CASE coalesce(json_type(e, '$."' || field_name || '"'), 'absent')
            WHEN 'absent' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null'
                ELSE 'number'
        END AS json_type
    FROM (
        SELECT *, unnest(json_keys(e)) AS field_name FROM objects
        UNION
        SELECT * FROM objects, schema_fields
    )
)
