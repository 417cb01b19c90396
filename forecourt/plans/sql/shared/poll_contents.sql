-- The last price per key in each usable response.
-- uses: listed_prices
SELECT poll_id, feed_id, stationcode, fueltype, CASE WHEN NOT isnan(price) THEN price END AS price, lastupdated
FROM listed_prices WHERE status = 'usable' AND stationcode IS NOT NULL AND fueltype IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id, stationcode, fueltype ORDER BY pos DESC) = 1
