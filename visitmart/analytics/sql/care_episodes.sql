-- uses: stg_encounters, int_claims_by_encounter
WITH visit AS (
    SELECT e.patient_id, provider_id, start_ts::DATE AS day, reimbursement_amount AS received
    FROM stg_encounters AS e LEFT JOIN int_claims_by_encounter USING (encounter_id)
    WHERE encounter_status = 'completed' AND e.patient_id IS NOT NULL AND start_ts IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 30) OVER (PARTITION BY patient_id ORDER BY day) AS episode
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS pause FROM visit)
)
SELECT patient_id, episode::INTEGER AS episode_no, min(day) AS first_date, max(day) AS last_date, count(*) AS visits,
       count(DISTINCT provider_id) AS providers, ifnull(sum(received), 0)::DECIMAL(18, 2) AS reimbursement_amount
FROM numbered GROUP BY ALL
