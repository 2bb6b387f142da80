-- uses: described_encounters
SELECT month_start, sum(COLUMNS(['billed_amount', 'reimbursement_amount']))::DECIMAL(18, 2)
FROM described_encounters GROUP BY ALL
