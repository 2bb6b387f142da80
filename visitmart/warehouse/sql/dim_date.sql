-- uses: stg_encounters
SELECT d AS date_key, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month_number,
       monthname(d) AS month_name, make_date(year(d), month(d), 1) AS month_start, weekofyear(d)::INTEGER AS week_number,
       dayofweek(d)::INTEGER AS day_of_week_number, dayname(d) AS day_name
FROM (SELECT unnest(generate_series(min(start_ts::DATE), max(start_ts::DATE), INTERVAL 1 DAY))::DATE AS d FROM stg_encounters)
