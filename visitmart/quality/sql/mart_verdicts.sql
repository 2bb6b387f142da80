-- uses: fct_encounters, dim_patient
WITH found (name, observed, wanted) AS (
    SELECT 'fact_grain::encounter_row_count', count(*), (SELECT count(*) FROM encounters) FROM fct_encounters
    UNION ALL SELECT 'fact_grain::encounter_key_unique', count(*) - count(DISTINCT encounter_key), 0 FROM fct_encounters
    UNION ALL SELECT 'fact_integrity::foreign_keys_not_null', count(*), 0 FROM fct_encounters
              WHERE patient_key || provider_key || clinic_key || payer_key || encounter_date_key IS NULL
    UNION ALL SELECT 'financials::non_negative', count(*), 0 FROM fct_encounters WHERE least(*COLUMNS('_amount$')) < 0
    UNION ALL SELECT 'scd2::one_current_row', count(*) FILTER (open_versions > 1), 0
              FROM (SELECT count(*) FILTER (is_current) AS open_versions FROM dim_patient GROUP BY patient_id)
)
SELECT name, if(observed = wanted, 'pass', 'fail') AS status, observed::DOUBLE AS observed, 'error' AS severity FROM found
