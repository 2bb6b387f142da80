WITH daily AS (
    SELECT * FROM profile_changes WHERE patient_id IS NOT NULL AND change_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, change_date ORDER BY change_id DESC) = 1
), openings AS (
    SELECT * FROM (SELECT *, [city, state, preferred_language, payer_id] AS profile FROM daily)
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY patient_id ORDER BY change_date)
)
SELECT patient_id, city, state, preferred_language, payer_id, change_date AS effective_from,
       lead(change_date) OVER (PARTITION BY patient_id ORDER BY change_date) AS effective_to,
       effective_to IS NULL AS is_current
FROM openings
