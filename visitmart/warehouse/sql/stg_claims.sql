SELECT * REPLACE (
    try_cast(left(submitted_at, 19) AS TIMESTAMP) AS submitted_at,
    try_cast(left(paid_at, 19) AS TIMESTAMP) AS paid_at,
    try_cast(billed_amount AS DECIMAL(18, 2)) AS billed_amount,
    try_cast(allowed_amount AS DECIMAL(18, 2)) AS allowed_amount,
    try_cast(reimbursement_amount AS DECIMAL(18, 2)) AS reimbursement_amount
)
FROM claims
