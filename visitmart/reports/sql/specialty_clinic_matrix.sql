-- uses: described_encounters
SELECT ['cell', 'specialty', 'clinic', 'total'][grouping(specialty, clinic_key) + 1] AS level, specialty, clinic_key,
       count(*) FILTER (completed) AS completed_encounters, avg(no_show::INTEGER) AS no_show_rate
FROM described_encounters
GROUP BY CUBE (specialty, clinic_key)
