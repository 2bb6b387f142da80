SELECT * REPLACE (try_cast(weekly_capacity_hours AS INTEGER) AS weekly_capacity_hours) FROM providers
