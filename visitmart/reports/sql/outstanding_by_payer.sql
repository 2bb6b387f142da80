-- uses: described_encounters
SELECT payer_key, payer_name, sum(outstanding_amount)::DECIMAL(18, 2) AS outstanding_amount
FROM described_encounters GROUP BY ALL
