SELECT * REPLACE (
    try_cast(left(start_ts, 19) AS TIMESTAMP) AS start_ts,
    try_cast(left(end_ts, 19) AS TIMESTAMP) AS end_ts,
    try_cast(scheduled_duration_minutes AS INTEGER) AS scheduled_duration_minutes,
    try_cast(base_encounter_cost AS DECIMAL(18, 2)) AS base_encounter_cost
) RENAME (status AS encounter_status)
FROM encounters
