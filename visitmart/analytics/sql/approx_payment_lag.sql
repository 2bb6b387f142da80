-- uses: stg_claims
SELECT payer_id, count(*) AS paid_claims, quantile_disc(days, 0.5) AS p50_days, quantile_disc(days, 0.9) AS p90_days,
       quantile_disc(days, 0.99) AS p99_days
FROM (SELECT payer_id, (paid_at::DATE - submitted_at::DATE)::INTEGER AS days FROM stg_claims)
WHERE days >= 0
GROUP BY ALL
