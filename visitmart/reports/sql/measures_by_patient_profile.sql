-- uses: described_encounters, described_referrals
SELECT patient_state, preferred_language, count(no_show) AS total_encounters, avg(no_show::INTEGER) AS no_show_rate,
       sum(reimbursement_amount)::DECIMAL(18, 2) AS reimbursement_amount,
       count(converted_flag) AS referrals, avg(converted_flag) AS referral_conversion_rate
FROM (FROM described_encounters UNION ALL BY NAME FROM described_referrals)
GROUP BY ALL
