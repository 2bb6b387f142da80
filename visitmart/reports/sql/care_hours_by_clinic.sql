-- uses: described_encounters
SELECT clinic_key, clinic_name, sum(care_minutes) / 60 AS completed_care_hours FROM described_encounters GROUP BY ALL
