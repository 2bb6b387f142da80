-- uses: described_encounters
SELECT sum(COLUMNS('_amount$'))::DECIMAL(18, 2),
       sum(reimbursement_amount) / nullif(sum(allowed_amount), 0) AS reimbursement_rate, avg(denied::INTEGER) AS denial_rate
FROM described_encounters
