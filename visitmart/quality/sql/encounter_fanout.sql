-- uses: fct_encounters
SELECT encounter_id, count(*) AS fact_rows,
       (SELECT count(*) FROM encounters AS e WHERE e.encounter_id IS NOT DISTINCT FROM f.encounter_id) AS source_rows,
       count(DISTINCT patient_key) AS patient_versions
FROM fct_encounters AS f
GROUP BY encounter_id HAVING fact_rows > 1
