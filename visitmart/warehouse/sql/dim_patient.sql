-- uses: stg_patients, stg_patient_profile_history
SELECT md5(patient_id || '|' || strftime(effective_from, '%Y-%m-%d')) AS patient_key, * EXCLUDE (created_at)
FROM stg_patients JOIN stg_patient_profile_history USING (patient_id)
