-- uses: stg_claims
WITH known AS (
    SELECT * FROM stg_claims WHERE submitted_at < TIMESTAMP '2026-04-01'
)
SELECT * FROM known WHERE paid_at IS NULL OR paid_at < TIMESTAMP '2026-04-01'
UNION ALL
SELECT * REPLACE (NULL AS paid_at, 0::DECIMAL(18, 2) AS reimbursement_amount, 'pending' AS claim_status)
FROM known WHERE paid_at >= TIMESTAMP '2026-04-01'
