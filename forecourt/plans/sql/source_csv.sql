-- uses: csv_rows
SELECT line_id, file_id, brandid, stationid, brand, code, name, address, isadblueavailable, latitude, longitude,
    stationcode, fueltype, price, lastupdated
FROM csv_rows
