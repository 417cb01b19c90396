SELECT stationcode, fueltype, price, lastupdated, poll_id, pos
FROM price_reports SEMI JOIN saved_prices USING (stationcode, fueltype)
