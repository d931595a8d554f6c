-- Every entry with its record's columns and its stop times as UTC instants.
-- uses: typed_records
SELECT
    * EXCLUDE (e, instants), e.station, e.code, e.estimated, instants[1] AS scheduled, e.eta, e.diff, e.diff_min,
    instants[2] AS departure_estimated, instants[3] AS departure_scheduled,
    instants[4] AS arrival_eta, instants[5] AS arrival_scheduled
FROM (
    SELECT *, list_transform(
        [e.scheduled, e.departure.estimated, e.departure.scheduled, e.arrival.estimated, e.arrival.scheduled],
        lambda t: CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END
    ) AS instants
    FROM (
        SELECT * EXCLUDE (times, next_entry), unnest(times) AS e, generate_subscripts(times, 1)::INT AS entry_position
        FROM typed_records
    )
)
