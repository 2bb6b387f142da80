-- uses: stg_encounters, stg_patient_profile_history
SELECT encounter_id, e.patient_id, encounter_date, count(h.patient_id) AS match_count,
       CASE match_count WHEN 0 THEN 'none' WHEN 1 THEN 'ok' ELSE 'several' END AS outcome,
       CASE WHEN match_count = 1 THEN max(h.effective_from) END AS effective_from,
       CASE WHEN match_count = 1 THEN max(h.payer_id) END AS profile_payer_id
FROM (SELECT *, start_ts::DATE AS encounter_date, row_number() OVER () AS row_no FROM stg_encounters) AS e
LEFT JOIN stg_patient_profile_history AS h
  ON h.patient_id = e.patient_id AND h.effective_from <= encounter_date AND encounter_date < ifnull(effective_to, DATE 'infinity')
GROUP BY row_no, encounter_id, e.patient_id, encounter_date
