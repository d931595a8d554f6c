-- uses: ranked_fact_rows
SELECT * EXCLUDE (preference), min(load_date) OVER (PARTITION BY train_stop_record_id) AS first_load_date
FROM ranked_fact_rows
QUALIFY preference = 1
