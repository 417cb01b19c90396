-- uses: wire_records, reports
SELECT origin_id AS msg_id, m.stationcode, m.fueltype, poll_id, pos,
    (epoch_us(m.received_at) - epoch_us(r.received_at)) // 1000 AS latency_ms
FROM wire_records m
LEFT JOIN reports r ON r.stationcode = m.stationcode AND r.fueltype = m.fueltype AND r.lastupdated = m.lastupdated
    AND r.received_at BETWEEN m.received_at - INTERVAL 600 SECOND AND m.received_at
WHERE topic = 'fuel/all' AND form = 'object' AND (m.stationcode || m.fueltype || m.lastupdated) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origin_id ORDER BY poll_id, pos) = 1
