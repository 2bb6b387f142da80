-- uses: described_encounters
SELECT month_start, count(*) FILTER (completed) AS completed_encounters FROM described_encounters GROUP BY ALL
