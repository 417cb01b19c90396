SELECT * FROM saved_prices
QUALIFY row_number() OVER (PARTITION BY brand, stationid, address, fueltype, lastupdated ORDER BY row_id) = 1
