-- uses: stg_claims, read_api_pages, complete_dates
WITH winners AS (
    SELECT record_id AS claim_id, record, ingest_date
    FROM read_api_pages SEMI JOIN complete_dates USING (ingest_date)
    WHERE entity = 'claims' AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingest_date DESC, shard_id DESC, position DESC) = 1
)
SELECT *, NULL::DATE AS ingest_date FROM stg_claims ANTI JOIN winners USING (claim_id)
UNION ALL
SELECT claim_id, record ->> 'encounter_id', record ->> 'patient_id', record ->> 'payer_id',
       try_cast(left(record ->> 'submitted_at', 19) AS TIMESTAMP), try_cast(left(record ->> 'paid_at', 19) AS TIMESTAMP),
       try_cast(record ->> 'billed_amount' AS DECIMAL(18, 2)), try_cast(record ->> 'allowed_amount' AS DECIMAL(18, 2)),
       try_cast(record ->> 'reimbursement_amount' AS DECIMAL(18, 2)), record ->> 'claim_status', ingest_date
FROM winners
