SELECT * FROM ingestion_manifest
QUALIFY row_number() OVER (
    PARTITION BY source, entity, ingest_date ORDER BY ingested_at_utc DESC, row_count DESC, sha256 DESC
) = 1
