SELECT patient_id, city, state, preferred_language, payer_id, change_date, change_id
FROM profile_changes
WHERE patient_id IS NOT NULL AND change_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY change_date DESC, change_id DESC) = 1
