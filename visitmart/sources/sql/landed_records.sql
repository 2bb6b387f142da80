SELECT 'patients' AS entity, patient_id AS record_id, to_json(t) AS record FROM patients AS t
UNION ALL SELECT 'providers', provider_id, to_json(t) FROM providers AS t
UNION ALL SELECT 'clinics', clinic_id, to_json(t) FROM clinics AS t
UNION ALL SELECT 'encounters', encounter_id, to_json(t) FROM encounters AS t
UNION ALL SELECT 'patient_profile_history', patient_id, to_json(t) FROM patient_profile_history AS t
UNION ALL SELECT 'referrals', referral_id, to_json(t) FROM referrals AS t
UNION ALL SELECT 'payers', payer_id, to_json(t) FROM payers AS t
UNION ALL SELECT 'claims', claim_id, to_json(t) FROM claims AS t
