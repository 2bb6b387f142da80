-- uses: stg_encounters, stg_referrals, stg_patient_profile_history
WITH event AS (
    SELECT 'encounters' AS table_name, encounter_id AS record_id, patient_id, start_ts::DATE AS event_date,
           provider_id, clinic_id, payer_id
    FROM stg_encounters
    UNION ALL SELECT 'referrals', referral_id, patient_id, referral_date, NULL, clinic_id, NULL FROM stg_referrals
), judged AS (
    SELECT table_name, record_id, patient_id, event_date, CASE
        WHEN event_date IS NULL THEN 'no_date'
        WHEN (patient_id IN (SELECT patient_id FROM patients)) IS NOT TRUE THEN 'unknown_patient'
        WHEN NOT EXISTS (
            FROM stg_patient_profile_history AS h
            WHERE h.patient_id = event.patient_id
              AND event_date BETWEEN effective_from AND ifnull(effective_to, DATE '9999-12-31') - 1
        ) THEN 'no_version'
        WHEN table_name = 'encounters' AND (provider_id IN (SELECT provider_id FROM providers)) IS NOT TRUE
            THEN 'unknown_provider'
        WHEN (clinic_id IN (SELECT clinic_id FROM clinics)) IS NOT TRUE THEN 'unknown_clinic'
        WHEN table_name = 'encounters' AND (payer_id IN (SELECT payer_id FROM payers)) IS NOT TRUE THEN 'unknown_payer'
    END AS reason
    FROM event
)
SELECT * FROM judged WHERE reason IS NOT NULL
