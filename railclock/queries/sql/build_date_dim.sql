-- uses: distinct_records
SELECT DISTINCT
    train_instance_date,
    strftime(train_instance_date, '%Y') AS "year",
    strftime(train_instance_date, '%m') AS "month",
    strftime(train_instance_date, '%d') AS "day",
    dayname(train_instance_date) AS day_of_week
FROM distinct_records
WHERE len(times) > 0
