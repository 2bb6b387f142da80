-- uses: stg_patient_profile_history
WITH RECURSIVE held AS (
    SELECT patient_id, month, payer_id
    FROM (SELECT *, unnest(range(13)) AS month FROM stg_patient_profile_history)
    WHERE patient_id IS NOT NULL AND payer_id IS NOT NULL AND effective_from <= DATE '2025-08-01' + to_months(month::INTEGER)
      AND (effective_to IS NULL OR DATE '2025-08-01' + to_months(month::INTEGER) < effective_to)
    QUALIFY row_number() OVER (PARTITION BY patient_id, month ORDER BY effective_from DESC, payer_id DESC) = 1
), shares AS (
    SELECT a.payer_id, b.payer_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.payer_id) AS share
    FROM held AS a JOIN held AS b ON a.patient_id = b.patient_id AND a.month + 1 = b.month
    GROUP BY a.payer_id, b.payer_id
), matrix AS (
    FROM shares
    UNION ALL SELECT DISTINCT payer_id, payer_id, if(payer_id IN (SELECT payer_id FROM shares), 0, 1) FROM held
), projection AS (
    SELECT 0 AS months_ahead, payer_id, (count(*) FILTER (month = 12))::DOUBLE AS expected_patients FROM held GROUP BY payer_id
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_patients * share)
    FROM projection JOIN matrix USING (payer_id) WHERE months_ahead < 24 GROUP BY months_ahead, target
)
SELECT * FROM projection
