WITH orphans (relationship, missing_id) AS (
    SELECT 'encounter_patient', patient_id FROM encounters ANTI JOIN patients USING (patient_id)
    UNION ALL SELECT 'encounter_provider', provider_id FROM encounters ANTI JOIN providers USING (provider_id)
    UNION ALL SELECT 'encounter_clinic', clinic_id FROM encounters ANTI JOIN clinics USING (clinic_id)
    UNION ALL SELECT 'encounter_payer', payer_id FROM encounters ANTI JOIN payers USING (payer_id)
    UNION ALL SELECT 'claim_encounter', encounter_id FROM claims ANTI JOIN encounters USING (encounter_id)
    UNION ALL SELECT 'claim_patient', patient_id FROM claims ANTI JOIN patients USING (patient_id)
    UNION ALL SELECT 'claim_payer', payer_id FROM claims ANTI JOIN payers USING (payer_id)
    UNION ALL SELECT 'referral_patient', patient_id FROM referrals ANTI JOIN patients USING (patient_id)
    UNION ALL SELECT 'referral_clinic', clinic_id FROM referrals ANTI JOIN clinics USING (clinic_id)
    UNION ALL SELECT 'profile_patient', patient_id FROM patient_profile_history ANTI JOIN patients USING (patient_id)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
