-- uses: described_encounters
SELECT provider_key, date_trunc('week', start_ts)::DATE AS week_start,
       ifnull(sum(scheduled_duration_minutes), 0) / 60 AS scheduled_hours, sum(care_minutes) / 60 AS completed_care_hours,
       weekly_capacity_hours,
       CASE WHEN weekly_capacity_hours > 0 THEN completed_care_hours / weekly_capacity_hours END AS utilization
FROM described_encounters
GROUP BY provider_key, week_start, weekly_capacity_hours
