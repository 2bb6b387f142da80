WITH RECURSIVE seen AS (
    SELECT DISTINCT patient_id, provider_id FROM encounters
    WHERE status = 'completed' AND patient_id IS NOT NULL AND provider_id IS NOT NULL
), linked AS (
    SELECT DISTINCT provider_id, unnest(team) AS colleague
    FROM (SELECT provider_id, list(provider_id) OVER (PARTITION BY patient_id) AS team FROM seen) WHERE len(team) <= 10
), reach (origin, provider_id) AS (
    SELECT DISTINCT provider_id, provider_id FROM seen
    UNION SELECT origin, colleague FROM reach JOIN linked USING (provider_id)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT provider_id, min(origin) AS group_id FROM reach GROUP BY ALL)
