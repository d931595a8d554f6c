-- uses: ranked_fact_rows, high_water_marks
SELECT r.* EXCLUDE (preference)
FROM ranked_fact_rows r JOIN high_water_marks USING (load_date)
WHERE collected_at > mark
QUALIFY preference = min(preference) OVER (PARTITION BY train_stop_record_id)
