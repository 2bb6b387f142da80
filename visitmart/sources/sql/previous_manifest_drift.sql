-- uses: daily_manifest
SELECT *, if(previous_row_count = 0, 1, row_count / previous_row_count) AS ratio,
       CASE ratio BETWEEN 0.5 AND 2 WHEN true THEN 'pass' WHEN false THEN 'fail' END AS status
FROM (
    SELECT source, entity, ingest_date, row_count, lag(ingest_date) OVER dates AS previous_date,
           lag(row_count) OVER dates AS previous_row_count
    FROM daily_manifest WINDOW dates AS (PARTITION BY source, entity ORDER BY ingest_date)
)
