-- uses: fct_referrals
SELECT source_channel, count(*) AS referrals, count(converted_at) AS converted_referrals FROM fct_referrals GROUP BY ALL
