-- uses: api_pull_audit
SELECT ingest_date FROM api_pull_audit GROUP BY ALL HAVING bool_and(complete) AND count(DISTINCT entity) = 8
