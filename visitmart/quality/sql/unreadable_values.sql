-- uses: landed_records
WITH texts AS (
    SELECT entity AS table_name, column_name, record ->> column_name AS raw_value
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM landed_records)
    WHERE regexp_matches(column_name, '_(date|at|ts|from|to)$')
)
SELECT *, count(*) AS row_count
FROM texts WHERE raw_value IS NOT NULL AND try_cast(raw_value AS TIMESTAMP) IS NULL
GROUP BY ALL
