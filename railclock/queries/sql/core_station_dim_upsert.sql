SELECT code, station, min(load_date) OVER (PARTITION BY code) AS first_load_date, load_date
FROM staged_station_dim
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY load_date DESC, station DESC NULLS LAST) = 1
