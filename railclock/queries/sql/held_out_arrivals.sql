-- uses: stop_delay_series, final_stop_per_run
-- The arrivals that predict_final_delay gives a forecast.
SELECT train_id, train_instance_date, s.station_code, s.delay_minutes, f.delay_minutes AS final_delay_minutes
FROM stop_delay_series s
JOIN final_stop_per_run f USING (train_id, train_instance_date)
WHERE s.stop_number < f.stop_number AND s.delay_minutes IS NOT NULL AND f.delay_minutes IS NOT NULL
  AND train_instance_date > (SELECT max(train_instance_date) - 7 FROM final_stop_per_run)
