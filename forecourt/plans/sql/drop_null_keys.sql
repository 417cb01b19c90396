SELECT * FROM price_reports WHERE stationcode IS NOT NULL AND fueltype IS NOT NULL
