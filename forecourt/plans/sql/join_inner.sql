-- uses: pairs
SELECT poll_id, pos, station_pos, stationcode, fueltype, price, lastupdated,
    brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude
FROM pairs WHERE code IS NOT NULL
