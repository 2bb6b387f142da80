-- uses: fct_referrals
SELECT count(*) AS referrals, count(intake_scheduled_at) AS intake_scheduled, count(converted_at) AS converted_referrals,
       avg(converted_flag) AS referral_conversion_rate
FROM fct_referrals
