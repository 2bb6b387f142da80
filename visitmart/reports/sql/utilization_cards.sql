-- uses: described_encounters
SELECT count(*) AS total_encounters, count(*) FILTER (completed) AS completed_encounters,
       sum(care_minutes) / 60 AS completed_care_hours, avg(no_show::INTEGER) AS no_show_rate
FROM described_encounters
