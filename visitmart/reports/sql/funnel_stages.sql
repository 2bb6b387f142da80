-- uses: referral_cards
SELECT unnest([1, 2, 3]) AS stage_no, unnest(['referral', 'intake_scheduled', 'converted']) AS stage,
       unnest([referrals, intake_scheduled, converted_referrals]) AS referral_count
FROM referral_cards
