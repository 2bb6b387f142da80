-- uses: judged_responses
SELECT *, json_array_length(document, '$.records')::BIGINT AS record_count,
       (document ->> '$.next_offset')::BIGINT AS next_offset
FROM judged_responses
WHERE usable
QUALIFY response_id = max(response_id) OVER (PARTITION BY ingest_date, shard_id, entity, request_offset)
