-- uses: stg_patient_profile_history
WITH messages AS (
    SELECT * FROM profile_changes WHERE patient_id IS NOT NULL AND change_date IS NOT NULL
), daily AS (
    SELECT *, [city, state, preferred_language, payer_id] AS profile
    FROM (
        FROM messages
        UNION ALL BY NAME
        SELECT *, effective_from AS change_date FROM stg_patient_profile_history SEMI JOIN messages USING (patient_id)
    )
    WHERE change_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, change_date
        ORDER BY change_id DESC NULLS LAST, payer_id DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
                 preferred_language DESC NULLS LAST
    ) = 1
), openings AS (
    SELECT *, lead(change_date) OVER (PARTITION BY patient_id ORDER BY change_date) AS until
    FROM (FROM daily QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY patient_id ORDER BY change_date))
)
SELECT * FROM stg_patient_profile_history ANTI JOIN messages USING (patient_id)
UNION ALL SELECT patient_id, city, state, preferred_language, payer_id, change_date, until, until IS NULL FROM openings
