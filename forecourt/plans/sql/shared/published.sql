-- uses: sent_rows
SELECT poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY pos, station_pos) AS ordinal, feed_id,
    CASE WHEN kind = 'snapshot' THEN 'array' ELSE 'object' END AS form,
    count(*) OVER (PARTITION BY poll_id) AS n_records,
    brandid, stationid, brand, name, address, isadblueavailable,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    stationcode, fueltype, CASE WHEN isfinite(price) THEN price END AS price, lastupdated
FROM sent_rows
