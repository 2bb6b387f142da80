-- uses: stg_encounters, stg_claims
SELECT visit.*
FROM (
    SELECT DISTINCT encounter_id, start_ts, start_ts + INTERVAL 7 DAY AS deadline
    FROM stg_encounters WHERE encounter_status = 'completed' AND encounter_id IS NOT NULL
) AS visit
ANTI JOIN stg_claims AS claim ON claim.encounter_id = visit.encounter_id AND submitted_at BETWEEN start_ts AND deadline
WHERE deadline < TIMESTAMP '2026-08-11'
