-- uses: fct_referrals
SELECT date_trunc('month', referral_date_key)::DATE AS month_start, clinic_key, clinic_name, source_channel,
       count(*) AS referrals, count(intake_scheduled_at) AS intake_scheduled, count(converted_at) AS converted,
       round(count(converted_at) / count(*), 4) AS conversion_rate
FROM fct_referrals JOIN clinics ON clinic_key = md5(clinic_id)
GROUP BY ALL
