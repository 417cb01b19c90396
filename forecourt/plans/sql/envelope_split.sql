-- uses: listed_stations
SELECT poll_id, feed_id, kind, station_pos, brandid, stationid, brand, code, name, address,
    isadblueavailable, latitude, longitude
FROM listed_stations
