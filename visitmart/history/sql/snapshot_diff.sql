-- uses: read_api_pages, complete_dates, declared_fields
WITH step AS (
    SELECT ingest_date AS later, lag(ingest_date) OVER (ORDER BY ingest_date) AS earlier
    FROM complete_dates QUALIFY earlier IS NOT NULL
), counted AS (
    SELECT * FROM read_api_pages WHERE entity IN ('encounters', 'referrals', 'claims') AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_date, entity, record_id ORDER BY shard_id DESC, position DESC) = 1
), cells AS (
    SELECT ingest_date, entity, record_id, field,
           if(regexp_matches(field, '_(amount|cost|minutes)$'), try_cast(record ->> field AS DOUBLE)::VARCHAR, record ->> field)
               AS value
    FROM counted JOIN declared_fields USING (entity)
), compared AS (
    SELECT later, entity, record_id, field, bool_or(ingest_date = earlier) AS was_there, bool_or(ingest_date = later) AS is_there,
           max(value) FILTER (ingest_date = earlier) IS DISTINCT FROM max(value) FILTER (ingest_date = later) AS differs
    FROM step JOIN cells ON ingest_date IN (earlier, later) GROUP BY ALL
)
SELECT later AS ingest_date, entity, record_id,
       CASE WHEN NOT was_there THEN 'inserted' WHEN NOT is_there THEN 'deleted' ELSE 'updated' END AS change,
       CASE WHEN was_there AND is_there THEN string_agg(field, ',' ORDER BY field) END AS changed_columns
FROM compared WHERE differs
GROUP BY later, entity, record_id, was_there, is_there
