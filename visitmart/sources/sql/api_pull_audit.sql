-- uses: judged_responses, followed_pages
WITH received AS (
    SELECT ingest_date, shard_id, source, entity, count(*) AS responses, count(*) FILTER (NOT usable) AS unusable_responses
    FROM judged_responses GROUP BY ALL
)
SELECT received.*, count(request_offset) AS pages, ifnull(sum(record_count), 0)::BIGINT AS records,
       max((document ->> '$.total')::BIGINT) FILTER (request_offset = 0) AS reported_total,
       ifnull(bool_or(ends), false) AS complete,
       if(bool_or(ends), NULL, ifnull(arg_max(next_offset, request_offset), 0)) AS resume_offset
FROM received LEFT JOIN followed_pages USING (ingest_date, shard_id, source, entity)
GROUP BY ALL
