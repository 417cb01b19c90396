-- uses: wire_records
SELECT origin_id AS msg_id, * EXCLUDE (origin, origin_id, received_at) FROM wire_records WHERE origin = 'message'
