-- uses: fct_encounters
SELECT payer_key, claim_status,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       count(*) AS encounter_count, sum(owed)::DECIMAL(18, 2) AS outstanding_amount,
       sum(owed) / sum(sum(owed)) OVER (PARTITION BY payer_key) AS payer_share
FROM (SELECT *, outstanding_amount AS owed, DATE '2026-08-10' - encounter_date_key AS age FROM fct_encounters)
WHERE owed > 0 AND age >= 0
GROUP BY payer_key, claim_status, age_band
