-- uses: wire_records
SELECT origin_id AS msg_id, item_pos, stationcode, fueltype, json_array(stationcode, fueltype)::VARCHAR AS message_key
FROM wire_records WHERE origin = 'message'
