-- uses: entity_row_counts, int_claims_by_encounter, dim_patient, dim_date, fct_encounters, fct_referrals
-- uses: mart_clinic_utilization_monthly, mart_payer_financials_monthly, mart_referral_funnel_monthly
SELECT 'stg_' || entity AS model, 'view' AS kind, row_count FROM entity_row_counts
UNION ALL SELECT 'int_claims_by_encounter', 'view', count(*) FROM int_claims_by_encounter
UNION ALL SELECT 'dim_patient', 'table', count(*) FROM dim_patient
UNION ALL SELECT 'dim_provider', 'table', count(*) FROM providers
UNION ALL SELECT 'dim_clinic_location', 'table', count(*) FROM clinics
UNION ALL SELECT 'dim_payer', 'table', count(*) FROM payers
UNION ALL SELECT 'dim_date', 'table', count(*) FROM dim_date
UNION ALL SELECT 'fct_encounters', 'table', count(*) FROM fct_encounters
UNION ALL SELECT 'fct_referrals', 'table', count(*) FROM fct_referrals
UNION ALL SELECT 'mart_clinic_utilization_monthly', 'table', count(*) FROM mart_clinic_utilization_monthly
UNION ALL SELECT 'mart_payer_financials_monthly', 'table', count(*) FROM mart_payer_financials_monthly
UNION ALL SELECT 'mart_referral_funnel_monthly', 'table', count(*) FROM mart_referral_funnel_monthly
