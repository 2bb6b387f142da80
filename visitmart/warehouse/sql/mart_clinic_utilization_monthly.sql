-- uses: fct_encounters
SELECT date_trunc('month', start_ts)::DATE AS month_start, clinic_key, clinic_name, state,
       count(*) AS scheduled_encounters,
       count(*) FILTER (encounter_status = 'completed') AS completed_encounters,
       count(*) FILTER (encounter_status = 'no_show') AS no_show_encounters,
       round(sum(scheduled_duration_minutes) / 60, 2) AS scheduled_hours,
       round(sum(actual_duration_minutes) / 60, 2) AS completed_care_hours,
       round(no_show_encounters / scheduled_encounters, 4) AS no_show_rate
FROM fct_encounters JOIN clinics ON clinic_key = md5(clinic_id)
GROUP BY month_start, clinic_key, clinic_name, state
