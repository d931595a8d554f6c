-- The rows of each id, ranked from the latest load's greatest downwards.
-- uses: timed_fact_rows
SELECT *, row_number() OVER (
    PARTITION BY train_stop_record_id
    ORDER BY load_date DESC, train_id DESC, arrived DESC NULLS LAST, departed DESC NULLS LAST,
        train_instance_date DESC NULLS LAST, estimated DESC NULLS LAST, scheduled DESC NULLS LAST, eta DESC NULLS LAST,
        diff DESC NULLS LAST, diff_min DESC NULLS LAST, departure_estimated DESC NULLS LAST,
        departure_scheduled DESC NULLS LAST, arrival_eta DESC NULLS LAST, arrival_scheduled DESC NULLS LAST,
        train_instance_id DESC, collected_at DESC, train_stop_id DESC
) AS preference
FROM timed_fact_rows
