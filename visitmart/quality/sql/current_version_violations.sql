SELECT p.patient_id, count(h.patient_id) AS versions, count(*) FILTER (is_current) AS current_versions
FROM (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL) AS p
LEFT JOIN patient_profile_history AS h ON h.patient_id = p.patient_id
GROUP BY ALL HAVING current_versions <> 1
