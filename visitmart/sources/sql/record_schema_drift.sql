-- uses: read_api_pages, declared_fields
WITH fields AS (
    SELECT ingest_date, entity, field, bool_or(declared) AS declared
    FROM (
        SELECT ingest_date, entity, unnest(json_keys(record)) AS field, false AS declared FROM read_api_pages
        UNION SELECT ingest_date, entity, field, true FROM read_api_pages JOIN declared_fields USING (entity)
    )
    GROUP BY ALL
)
SELECT fields.*, count(*) FILTER (json_type(record, field) <> 'NULL') AS with_value,
       count(*) FILTER (json_type(record, field) = 'NULL') AS with_null,
       count(*) FILTER (json_type(record, field) IS NULL) AS missing
FROM fields JOIN read_api_pages USING (ingest_date, entity)
GROUP BY ALL
