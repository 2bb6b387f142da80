-- uses: dim_patient, dim_provider, dim_clinic_location, dim_payer, dim_date, fct_encounters, fct_referrals
WITH model_rows (model, record) AS MATERIALIZED (
    SELECT 'dim_patient', to_json(t) FROM dim_patient AS t
    UNION ALL SELECT 'dim_provider', to_json(t) FROM dim_provider AS t
    UNION ALL SELECT 'dim_clinic_location', to_json(t) FROM dim_clinic_location AS t
    UNION ALL SELECT 'dim_payer', to_json(t) FROM dim_payer AS t
    UNION ALL SELECT 'dim_date', to_json(t) FROM dim_date AS t
    UNION ALL SELECT 'fct_encounters', to_json(t) FROM fct_encounters AS t
    UNION ALL SELECT 'fct_referrals', to_json(t) FROM fct_referrals AS t
), suite (model, column_names, test_names) AS (VALUES
    ('dim_patient', ['patient_key'], ['unique', 'not_null']),
    ('dim_patient', ['patient_id'], ['not_null', 'no_multiple_current_patient_versions']),
    ('dim_patient', ['effective_from'], ['not_null']),
    ('dim_provider', ['provider_key', 'provider_id'], ['unique', 'not_null']),
    ('dim_clinic_location', ['clinic_key', 'clinic_id'], ['unique', 'not_null']),
    ('dim_payer', ['payer_key', 'payer_id'], ['unique', 'not_null']),
    ('dim_date', ['date_key'], ['unique', 'not_null']),
    ('fct_referrals', ['referral_key', 'referral_id'], ['unique', 'not_null']),
    ('fct_encounters', ['encounter_key', 'encounter_id'], ['unique', 'not_null']),
    ('fct_encounters', ['encounter_id'], ['no_claim_fanout']),
    ('fct_encounters', ['patient_key', 'provider_key', 'clinic_key', 'payer_key', 'encounter_date_key'],
     ['not_null', 'relationships'])
), tests AS (
    SELECT model, column_name, unnest(test_names) AS test FROM (SELECT *, unnest(column_names) AS column_name FROM suite)
), tallies AS (
    SELECT model, column_name, record ->> column_name AS value, count(*) AS n,
           count(*) FILTER ((record ->> 'is_current') = 'true') AS n_current
    FROM (SELECT DISTINCT model, column_name FROM tests) JOIN model_rows USING (model) GROUP BY ALL
), resolved AS (
    SELECT *, bool_or(model LIKE 'dim%') OVER (PARTITION BY replace(column_name, 'encounter_date', 'date'), value) AS is_key
    FROM tallies
)
SELECT model, column_name, test, value,
       CASE test
           WHEN 'unique' THEN (n > 1 AND value IS NOT NULL)::BIGINT
           WHEN 'not_null' THEN if(value IS NULL, n, 0)
           WHEN 'relationships' THEN if(value IS NULL OR is_key, 0, n)
           WHEN 'no_claim_fanout' THEN (n > 1)::BIGINT
           ELSE (n_current > 1)::BIGINT
       END AS faults
FROM tests LEFT JOIN resolved USING (model, column_name)
