-- uses: stg_encounters, stg_patient_profile_history, scd2_merge
WITH visit AS (
    SELECT DISTINCT encounter_id, patient_id, start_ts::DATE AS encounter_date FROM stg_encounters WHERE encounter_id IS NOT NULL
), version AS (
    SELECT *, false AS merged FROM stg_patient_profile_history UNION ALL SELECT *, true FROM scd2_merge
)
SELECT visit.*, md5(patient_id || '|' || max(effective_from) FILTER (NOT merged)) AS old_patient_key,
       md5(patient_id || '|' || max(effective_from) FILTER (merged)) AS new_patient_key
FROM visit JOIN version USING (patient_id)
WHERE effective_from <= encounter_date AND encounter_date < ifnull(effective_to, DATE 'infinity')
GROUP BY encounter_id, patient_id, encounter_date
HAVING old_patient_key IS DISTINCT FROM new_patient_key
