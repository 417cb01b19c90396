-- Every price of a usable response with each of its stations there, or with nulls.
-- uses: listed_prices, listed_stations
SELECT p.poll_id, pos, coalesce(station_pos, -1) AS station_pos, p.feed_id, p.kind, code,
    brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude,
    stationcode, fueltype, price, lastupdated
FROM listed_prices p
LEFT JOIN listed_stations s ON s.poll_id = p.poll_id AND code = stationcode
WHERE status = 'usable'
