-- uses: daily_manifest
SELECT source, entity, ingest_date, row_count, sha256, ingested_at_utc
FROM daily_manifest
WHERE ingest_date < DATE '2026-08-10'
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY source, entity)
