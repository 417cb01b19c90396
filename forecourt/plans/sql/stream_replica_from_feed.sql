-- uses: published
SELECT stationcode, fueltype, price, lastupdated,
    brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude, feed_id, poll_id
FROM published
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY poll_id DESC, ordinal DESC) = 1
