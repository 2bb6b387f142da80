-- uses: daily_manifest
SELECT source, entity, row_count, sha256, ingested_at_utc FROM daily_manifest WHERE ingest_date = DATE '2026-08-10'
