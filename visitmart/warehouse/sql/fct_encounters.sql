-- uses: stg_encounters, dim_patient, int_claims_by_encounter
WITH visit AS (
    SELECT stg_encounters.*, patient_key
    FROM stg_encounters
    JOIN (SELECT patient_id, patient_key, effective_from, effective_to FROM dim_patient) USING (patient_id)
    JOIN (SELECT provider_id FROM providers) USING (provider_id)
    JOIN (SELECT clinic_id FROM clinics) USING (clinic_id)
    JOIN (SELECT payer_id FROM payers) USING (payer_id)
    WHERE start_ts::DATE BETWEEN effective_from AND ifnull(effective_to, DATE '9999-12-31') - 1
), claimed AS (
    SELECT encounter_id, billed_amount AS billed, allowed_amount AS allowed, reimbursement_amount AS received,
           claim_status AS status, source_claim_count AS claim_rows
    FROM int_claims_by_encounter
)
SELECT md5(encounter_id) AS encounter_key, encounter_id, patient_key, md5(provider_id) AS provider_key,
       md5(clinic_id) AS clinic_key, md5(payer_id) AS payer_key, start_ts::DATE AS encounter_date_key,
       start_ts, end_ts, session_type, encounter_status, scheduled_duration_minutes,
       if(encounter_status = 'completed' AND end_ts > start_ts, date_diff('minute', start_ts, end_ts), 0)
           AS actual_duration_minutes,
       coalesce(billed, base_encounter_cost, 0)::DECIMAL(18, 2) AS billed_amount,
       ifnull(allowed, 0)::DECIMAL(18, 2) AS allowed_amount,
       ifnull(received, 0)::DECIMAL(18, 2) AS reimbursement_amount,
       greatest(coalesce(allowed, base_encounter_cost, 0) - reimbursement_amount, 0)::DECIMAL(18, 2) AS outstanding_amount,
       ifnull(status, 'not_submitted') AS claim_status,
       ifnull(claim_rows, 0) AS source_claim_count
FROM visit LEFT JOIN claimed USING (encounter_id)
