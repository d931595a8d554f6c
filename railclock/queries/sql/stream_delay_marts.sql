-- uses: stop_delay_series
SELECT * FROM stop_delay_series
