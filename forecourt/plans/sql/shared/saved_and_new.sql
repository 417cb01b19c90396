SELECT stationcode, fueltype, price, lastupdated, row_id, false AS is_new FROM saved_prices
UNION ALL BY NAME
SELECT stationcode, fueltype, price, lastupdated, true AS is_new, poll_id, pos FROM price_reports
WHERE stationcode IS NOT NULL AND fueltype IS NOT NULL
