-- uses: landed_records
SELECT entity AS table_name, record_id, count(*) AS row_count, count(DISTINCT record::VARCHAR) AS distinct_rows
FROM landed_records
WHERE record_id IS NOT NULL AND entity <> 'patient_profile_history'
GROUP BY ALL HAVING row_count > 1
