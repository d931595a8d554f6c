-- uses: snapshots=landed_snapshots, station_delays
SELECT * FROM station_delays
