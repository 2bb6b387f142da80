-- uses: described_encounters, described_referrals
WITH care AS (
    SELECT month_start, clinic_key, count(*) AS total_encounters, sum(care_minutes) / 60 AS completed_care_hours,
           avg(no_show::INTEGER) AS no_show_rate, sum(COLUMNS(['reimbursement_amount', 'outstanding_amount']))::DECIMAL(18, 2),
           rank() OVER (PARTITION BY month_start ORDER BY sum(care_minutes) DESC) AS place
    FROM described_encounters GROUP BY month_start, clinic_key
), funnel AS (
    SELECT month_start, clinic_key, count(*) AS referrals, avg(converted_flag) AS referral_conversion_rate
    FROM described_referrals GROUP BY ALL
)
SELECT * EXCLUDE (place) REPLACE (ifnull(total_encounters, 0) AS total_encounters, ifnull(referrals, 0) AS referrals),
       place::INTEGER AS care_hours_rank
FROM care FULL JOIN funnel USING (month_start, clinic_key)
