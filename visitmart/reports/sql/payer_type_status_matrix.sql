-- uses: described_encounters
SELECT payer_type,
       count(*) FILTER (claim_status = 'paid') AS paid,
       count(*) FILTER (claim_status = 'pending') AS pending,
       count(*) FILTER (claim_status = 'denied') AS denied,
       count(*) FILTER (claim_status = 'partial') AS partial,
       count(*) FILTER (claim_status = 'not_submitted') AS not_submitted,
       count(*) FILTER (claim_status NOT IN ('paid', 'pending', 'denied', 'partial', 'not_submitted')) AS other_status
FROM described_encounters GROUP BY ALL
