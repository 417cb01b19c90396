-- uses: wire_records
SELECT topic, stationcode, fueltype, price, lastupdated, origin_id AS msg_id, item_pos
FROM wire_records WHERE origin = 'message'
QUALIFY row_number() OVER (PARTITION BY topic, stationcode, fueltype ORDER BY origin_id DESC, item_pos DESC) = 1
