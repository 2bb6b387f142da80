SELECT * REPLACE (
    try_cast(referral_date AS DATE) AS referral_date,
    try_cast(left(intake_scheduled_at, 19) AS TIMESTAMP) AS intake_scheduled_at,
    try_cast(left(converted_at, 19) AS TIMESTAMP) AS converted_at
)
FROM referrals
