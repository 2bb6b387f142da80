-- uses: stg_claims
SELECT encounter_id, max(COLUMNS(['patient_id', 'payer_id'])), sum(COLUMNS('_amount$'))::DECIMAL(18, 2),
       max(claim_status) AS claim_status, count(*) AS source_claim_count
FROM (SELECT DISTINCT * FROM stg_claims)
GROUP BY ALL
