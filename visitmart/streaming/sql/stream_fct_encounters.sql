-- uses: fct_encounters
SELECT * FROM fct_encounters
