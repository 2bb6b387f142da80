SELECT column_name, id_value, count(*) AS estimated_rows, (SELECT count(*) FROM encounters) AS total_rows
FROM (UNPIVOT encounters ON patient_id, provider_id, clinic_id, payer_id INTO NAME column_name VALUE id_value)
GROUP BY column_name, id_value
HAVING 100 * count(*) >= (SELECT count(*) FROM encounters)
