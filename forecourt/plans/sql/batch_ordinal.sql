-- uses: clean_pairs
SELECT poll_id, pos, station_pos, stationcode, fueltype,
    row_number() OVER (PARTITION BY poll_id ORDER BY pos, station_pos) AS ordinal,
    count(*) OVER (PARTITION BY poll_id) AS n_records
FROM clean_pairs
