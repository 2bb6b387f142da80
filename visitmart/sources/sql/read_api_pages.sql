-- uses: followed_pages
SELECT ingest_date, shard_id, source, entity, position, record ->> id_field AS record_id, record::VARCHAR AS record
FROM (
    SELECT *, records_before + unnest(range(record_count)) AS position, unnest(document -> '$.records[*]') AS record
    FROM followed_pages WHERE ends
)
