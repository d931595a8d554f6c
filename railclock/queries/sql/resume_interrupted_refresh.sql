-- uses: snapshots=accepted_snapshots, stop_delay_series
SELECT * FROM stop_delay_series
