-- uses: outcomes
SELECT stationcode, fueltype, price, updated_at AS lastupdated,
    brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude, poll_id, pos
FROM outcomes WHERE outcome = 'kept'
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY poll_id DESC, pos DESC) = 1
