-- uses: merge_changes, stations
SELECT stationcode, fueltype, price, lastupdated, s.* EXCLUDE (code)
FROM merge_changes LEFT JOIN stations s ON code = stationcode WHERE op = 'update'
