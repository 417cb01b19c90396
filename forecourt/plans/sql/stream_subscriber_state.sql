-- uses: wire_records
WITH state AS (
    SELECT stationcode, fueltype, price, lastupdated,
        brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude, origin_id AS msg_id, item_pos
    FROM wire_records WHERE topic = 'fuel/all'
    QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY origin_id DESC, item_pos DESC) = 1
)
SELECT *, row_number() OVER (ORDER BY msg_id, item_pos) AS state_pos FROM state
