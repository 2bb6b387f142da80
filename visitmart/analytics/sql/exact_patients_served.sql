-- uses: stg_encounters
SELECT ['clinic_month', 'clinic', 'month', 'total'][grouping(clinic_id, month_start) + 1] AS level, clinic_id, month_start,
       count(*) AS visits, count(DISTINCT patient_id) AS patients
FROM (SELECT *, date_trunc('month', start_ts)::DATE AS month_start FROM stg_encounters)
WHERE encounter_status = 'completed' AND start_ts IS NOT NULL AND patient_id IS NOT NULL AND clinic_id IS NOT NULL
GROUP BY CUBE (clinic_id, month_start)
