-- uses: wire_records
SELECT stationcode, fueltype, price, lastupdated,
    brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude, origin, origin_id, item_pos
FROM wire_records WHERE origin = 'file' OR topic = 'fuel/all'
QUALIFY row_number() OVER (
    PARTITION BY stationcode, fueltype ORDER BY origin = 'message' DESC, origin_id DESC, item_pos DESC) = 1
