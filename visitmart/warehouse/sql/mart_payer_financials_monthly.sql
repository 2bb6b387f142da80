-- uses: fct_encounters
SELECT date_trunc('month', start_ts)::DATE AS month_start, payer_key, payer_name, payer_type,
       count(*) AS encounter_count, sum(COLUMNS('_amount$'))::DECIMAL(18, 2),
       round(avg((claim_status = 'denied')::DOUBLE) FILTER (claim_status <> 'not_submitted'), 4) AS denial_rate
FROM fct_encounters JOIN payers ON payer_key = md5(payer_id)
GROUP BY ALL
