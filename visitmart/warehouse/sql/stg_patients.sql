SELECT * REPLACE (try_cast(birth_date AS DATE) AS birth_date, try_cast(left(created_at, 19) AS TIMESTAMP) AS created_at)
FROM patients
