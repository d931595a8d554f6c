-- The series rows with a known delay, and their delay and its change in whole seconds.
-- uses: stop_delay_series
SELECT *, (delay_minutes * 60)::BIGINT AS delay_seconds, (delay_diff_minutes * 60)::BIGINT AS diff_seconds
FROM stop_delay_series
WHERE delay_minutes IS NOT NULL
