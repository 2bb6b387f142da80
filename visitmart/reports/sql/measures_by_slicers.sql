-- uses: described_encounters
SELECT month_start, state, specialty, payer_type, count(*) AS total_encounters,
       count(*) FILTER (completed) AS completed_encounters, count(*) FILTER (no_show) AS no_show_encounters,
       avg(no_show::INTEGER) AS no_show_rate, sum(care_minutes) / 60 AS completed_care_hours,
       sum(COLUMNS('_amount$'))::DECIMAL(18, 2),
       sum(reimbursement_amount) / nullif(sum(allowed_amount), 0) AS reimbursement_rate,
       count(*) FILTER (denied) AS denied_claims, count(denied) AS submitted_claims, avg(denied::INTEGER) AS denial_rate
FROM described_encounters
WHERE encounter_date_key BETWEEN DATE '2025-01-01' AND DATE '2026-06-30' AND payer_type IN ('commercial', 'medicaid_managed')
GROUP BY ALL
