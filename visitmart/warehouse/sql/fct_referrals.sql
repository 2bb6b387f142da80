-- uses: stg_referrals, dim_patient
SELECT md5(referral_id) AS referral_key, referral_id, patient_key, md5(clinic_id) AS clinic_key,
       referral_date AS referral_date_key, source_channel, referral_status, intake_scheduled_at, converted_at,
       (intake_scheduled_at IS NOT NULL)::INTEGER AS intake_scheduled_flag,
       (converted_at IS NOT NULL)::INTEGER AS converted_flag
FROM stg_referrals JOIN dim_patient USING (patient_id) JOIN clinics USING (clinic_id)
WHERE referral_date BETWEEN effective_from AND ifnull(effective_to, DATE '9999-12-31') - 1
