-- uses: fct_encounters, dim_patient, dim_provider, dim_clinic_location, dim_payer
SELECT *, date_trunc('month', start_ts)::DATE AS month_start, actual_duration_minutes AS care_minutes,
       encounter_status IS NOT DISTINCT FROM 'completed' AS completed,
       encounter_status IS NOT DISTINCT FROM 'no_show' AS no_show,
       CASE WHEN claim_status <> 'not_submitted' THEN claim_status = 'denied' END AS denied
FROM fct_encounters
JOIN (SELECT patient_key, max(state) AS patient_state, max(preferred_language) AS preferred_language
      FROM dim_patient GROUP BY ALL) USING (patient_key)
JOIN (SELECT provider_key, max(COLUMNS(['specialty', 'weekly_capacity_hours'])) FROM dim_provider GROUP BY ALL) USING (provider_key)
JOIN (SELECT clinic_key, max(COLUMNS(['clinic_name', 'state'])) FROM dim_clinic_location GROUP BY ALL) USING (clinic_key)
JOIN (SELECT payer_key, max(COLUMNS(['payer_name', 'payer_type'])) FROM dim_payer GROUP BY ALL) USING (payer_key)
