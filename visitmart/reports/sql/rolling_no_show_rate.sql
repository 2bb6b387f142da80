-- uses: fct_encounters, dim_date
WITH grid AS (
    SELECT clinic_key, unnest((SELECT list(date_key) FROM dim_date)) AS date_key
    FROM (SELECT DISTINCT clinic_key FROM fct_encounters)
), counted_on AS (
    SELECT clinic_key, encounter_date_key + unnest(range(28))::INTEGER AS date_key,
           (encounter_status IS NOT DISTINCT FROM 'no_show')::INTEGER AS missed
    FROM fct_encounters
)
SELECT clinic_key, date_key, count(missed) AS encounters_28d, count(*) FILTER (missed = 1) AS no_shows_28d,
       avg(missed) AS no_show_rate_28d
FROM grid LEFT JOIN counted_on USING (clinic_key, date_key)
GROUP BY ALL
