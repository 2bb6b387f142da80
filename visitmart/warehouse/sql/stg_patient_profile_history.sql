SELECT * REPLACE (try_cast(effective_from AS DATE) AS effective_from, try_cast(effective_to AS DATE) AS effective_to)
FROM patient_profile_history
