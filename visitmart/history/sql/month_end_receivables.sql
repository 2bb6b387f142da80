-- uses: stg_claims
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(submitted_at)), max(submitted_at), INTERVAL 1 MONTH)))
           AS month_end
    FROM stg_claims
), restated AS (
    SELECT month_end, payer_id, ifnull(allowed_amount, 0) AS allowed,
           if(paid_at::DATE > month_end, 'pending', claim_status) AS status,
           if(paid_at::DATE > month_end, 0, ifnull(reimbursement_amount, 0)) AS received
    FROM month_ends JOIN stg_claims ON submitted_at::DATE <= month_end
)
SELECT month_end, payer_id, count(*) AS submitted_claims, count(*) FILTER (status = 'pending') AS pending_claims,
       sum(received)::DECIMAL(18, 2) AS reimbursement_amount,
       sum(greatest(allowed - received, 0))::DECIMAL(18, 2) AS outstanding_amount
FROM restated GROUP BY ALL
