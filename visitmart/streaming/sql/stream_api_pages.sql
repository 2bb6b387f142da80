-- uses: judged_responses, latest_pages
SELECT ingest_date, source, entity, count(record_count) AS pages, ifnull(sum(record_count), 0)::BIGINT AS records,
       count(*) FILTER (NOT usable) AS rejected_responses
FROM judged_responses LEFT JOIN (SELECT response_id, record_count FROM latest_pages) USING (response_id)
GROUP BY ALL
