-- uses: final_stop_per_run
-- The runs that predict_late_run gives a probability.
SELECT train_id, train_instance_date, delay_minutes > 5 AS is_late
FROM final_stop_per_run
WHERE delay_minutes IS NOT NULL AND train_instance_date > (SELECT max(train_instance_date) - 7 FROM final_stop_per_run)
