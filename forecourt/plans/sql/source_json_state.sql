-- uses: wire_records
SELECT origin_id AS file_id, * EXCLUDE (origin, origin_id, topic, received_at, form)
FROM wire_records WHERE origin = 'file'
