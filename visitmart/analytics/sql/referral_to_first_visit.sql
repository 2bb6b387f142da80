-- uses: stg_referrals, stg_encounters
SELECT referral_id, r.patient_id, referral_date, count(start_ts) AS visits_90d, min(start_ts)::DATE AS first_visit_date,
       (first_visit_date - referral_date)::INTEGER AS wait_days
FROM (SELECT *, row_number() OVER () AS row_no FROM stg_referrals) AS r
LEFT JOIN (FROM stg_encounters WHERE encounter_status = 'completed') AS e
  ON e.patient_id = r.patient_id AND start_ts::DATE BETWEEN referral_date AND referral_date + 90
GROUP BY row_no, referral_id, r.patient_id, referral_date
