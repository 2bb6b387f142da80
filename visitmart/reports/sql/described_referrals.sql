-- uses: fct_referrals, dim_patient
SELECT *, date_trunc('month', referral_date_key)::DATE AS month_start
FROM fct_referrals
JOIN (SELECT patient_key, max(state) AS patient_state, max(preferred_language) AS preferred_language
      FROM dim_patient GROUP BY ALL) USING (patient_key)
