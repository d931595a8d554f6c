SELECT DISTINCT ON (train_instance_date)
    *,
    min(load_date) OVER (PARTITION BY train_instance_date) AS first_load_date,
    count(*) OVER (PARTITION BY train_instance_date, load_date) AS n_candidates
FROM staged_date_dim
WHERE train_instance_date IS NOT NULL
ORDER BY load_date DESC, year_text DESC NULLS LAST, month_text DESC NULLS LAST, day_text DESC NULLS LAST,
    day_of_week DESC NULLS LAST
