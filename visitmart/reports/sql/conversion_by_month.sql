-- uses: described_referrals
SELECT month_start, avg(converted_flag) AS referral_conversion_rate FROM described_referrals GROUP BY ALL
