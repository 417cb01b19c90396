-- uses: time_readings
SELECT row_id, stationcode, fueltype, lastupdated, dayfirst_time AS updated_at
FROM saved_prices LEFT JOIN time_readings USING (lastupdated)
