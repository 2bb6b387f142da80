-- uses: stg_patient_profile_history
WITH spans AS (
    SELECT patient_id, effective_from AS opens, ifnull(effective_to, DATE 'infinity') AS closes
    FROM stg_patient_profile_history WHERE patient_id IS NOT NULL AND opens < closes
), cuts AS (
    SELECT *, lead(day) OVER (PARTITION BY patient_id ORDER BY day) AS until
    FROM (SELECT patient_id, opens AS day FROM spans UNION SELECT patient_id, closes FROM spans)
), pieces AS (
    SELECT patient_id, day, until,
           CASE count(*) FILTER (opens <= day AND day < closes) WHEN 0 THEN 'gap' WHEN 1 THEN 'sound' ELSE 'overlap' END AS kind
    FROM cuts JOIN spans USING (patient_id) WHERE until IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY day)
              - row_number() OVER (PARTITION BY patient_id, kind ORDER BY day) AS island
    FROM pieces
)
SELECT patient_id, min(day) AS from_date, nullif(max(until), DATE 'infinity') AS to_date, kind
FROM islands WHERE kind <> 'sound'
GROUP BY patient_id, kind, island
