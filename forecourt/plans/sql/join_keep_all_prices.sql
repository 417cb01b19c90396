-- uses: reports, stations
SELECT poll_id, pos, stationcode, fueltype, price, lastupdated, s.* EXCLUDE (code)
FROM reports LEFT JOIN stations s ON code = stationcode
