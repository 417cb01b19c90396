-- uses: complete_pairs
SELECT * FROM complete_pairs
QUALIFY row_number() OVER (
    PARTITION BY poll_id, brand, stationid, address, fueltype, lastupdated ORDER BY pos, station_pos) = 1
