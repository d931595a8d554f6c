SELECT * REPLACE (timezone('UTC', collected_at_t) AS collected_at_t)
FROM staged_position_fact
WHERE collected_at_t IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY train_stop_record_id
    ORDER BY load_date DESC, train_instance_id DESC, train_id DESC, train_instance_date DESC NULLS LAST,
        collected_at_t DESC, latitude DESC, longitude DESC, speed DESC NULLS LAST, direction DESC NULLS LAST
) = 1
