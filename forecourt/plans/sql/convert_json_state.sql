-- uses: wire_records
SELECT origin_id AS file_id, item_pos, brandid, stationid, brand, name, address, isadblueavailable,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    stationcode, fueltype, CASE WHEN isfinite(price) THEN price END AS price, lastupdated
FROM wire_records WHERE origin = 'file'
