-- uses: listed_prices
SELECT poll_id, pos, feed_id, kind, stationcode, fueltype, price, lastupdated, n_stations FROM listed_prices
