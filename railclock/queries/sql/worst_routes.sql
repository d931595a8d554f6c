-- uses: final_stop_per_run
SELECT row_number() OVER (
    ORDER BY mean_delay_minutes DESC, departing_location NULLS FIRST, final_arrival_destination NULLS FIRST
)::INT AS route_rank, *
FROM (
    SELECT
        departing_location, final_arrival_destination, count(*) AS n_runs,
        sum((delay_minutes * 60)::BIGINT) / (60 * count(*)) AS mean_delay_minutes,
        max(delay_minutes) AS max_delay_minutes, avg((delay_minutes > 0)::INT) AS delayed_share
    FROM final_stop_per_run WHERE delay_minutes IS NOT NULL GROUP BY ALL
)
QUALIFY route_rank <= 10
