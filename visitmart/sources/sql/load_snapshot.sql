-- uses: api_pull_audit, complete_dates, record_schema_drift
SELECT source || '_' || entity AS table_name, ingest_date, row_count, ifnull(nulls, 0)::BIGINT AS null_cells
FROM (SELECT ingest_date, source, entity, sum(records)::BIGINT AS row_count FROM api_pull_audit GROUP BY ALL)
LEFT JOIN (
    SELECT ingest_date, entity, sum(with_null + missing) AS nulls FROM record_schema_drift WHERE declared GROUP BY ALL
) USING (ingest_date, entity)
WHERE ingest_date = (SELECT max(ingest_date) FROM complete_dates)
