-- uses: latest_pages
WITH RECURSIVE walk AS (
    SELECT *, 0::BIGINT AS records_before FROM latest_pages WHERE request_offset = 0
    UNION ALL
    SELECT page.*, walk.records_before + walk.record_count
    FROM latest_pages AS page JOIN walk USING (ingest_date, shard_id, entity)
    WHERE page.request_offset = walk.next_offset AND page.request_offset > walk.request_offset
)
SELECT *, bool_or(next_offset IS NULL) OVER (PARTITION BY ingest_date, shard_id, entity) AS ends FROM walk
