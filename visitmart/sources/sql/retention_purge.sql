-- uses: read_api_pages, complete_dates, known_entities
WITH stored AS (
    SELECT ingest_date, entity,
           IF(entity IN ('providers', 'clinics', 'payers'), NULL, record ->> 'patient_id') AS patient_id,
           CASE entity WHEN 'patients' THEN [record ->> 'created_at']
                       WHEN 'encounters' THEN [record ->> 'start_ts']
                       WHEN 'referrals' THEN [record ->> 'referral_date']
                       WHEN 'claims' THEN [record ->> 'submitted_at', record ->> 'paid_at'] END AS activity
    FROM read_api_pages SEMI JOIN complete_dates USING (ingest_date)
), expired AS (
    SELECT patient_id AS expired_id
    FROM (SELECT patient_id, unnest(activity) AS moment FROM stored)
    GROUP BY patient_id
    HAVING max(try_cast(moment AS TIMESTAMP)) < DATE '2025-09-14'
)
SELECT ingest_date, entity, count(expired_id) AS deleted_rows, count(stored.entity) - count(expired_id) AS kept_rows,
       count(DISTINCT expired_id) AS deleted_patients
FROM (SELECT ingest_date, entity FROM complete_dates, known_entities)
LEFT JOIN stored USING (ingest_date, entity)
LEFT JOIN expired ON patient_id = expired_id
GROUP BY ALL
