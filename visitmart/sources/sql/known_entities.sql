SELECT * FROM (VALUES
    ('clinical', 'patients', 'patient_id'), ('clinical', 'providers', 'provider_id'),
    ('clinical', 'clinics', 'clinic_id'), ('clinical', 'encounters', 'encounter_id'),
    ('crm', 'patient_profile_history', 'patient_id'), ('crm', 'referrals', 'referral_id'),
    ('finance', 'payers', 'payer_id'), ('finance', 'claims', 'claim_id')
) AS known (source, entity, id_field)
