-- uses: stations
SELECT row_id, stationcode, fueltype, price, lastupdated, s.* EXCLUDE (code)
FROM saved_prices JOIN stations s ON code = stationcode
