-- The staged time fact rows that have a collection time, with their instants in UTC.
SELECT * REPLACE (
    timezone('UTC', scheduled) AS scheduled,
    timezone('UTC', departure_estimated) AS departure_estimated,
    timezone('UTC', departure_scheduled) AS departure_scheduled,
    timezone('UTC', arrival_eta) AS arrival_eta,
    timezone('UTC', arrival_scheduled) AS arrival_scheduled,
    timezone('UTC', collected_at) AS collected_at
)
FROM staged_time_fact
WHERE collected_at IS NOT NULL
