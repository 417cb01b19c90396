-- uses: reports
SELECT poll_id, pos, r.received_at, stationcode, fueltype, price, record_id, brand, name, address, isadblueavailable
FROM reports r LEFT JOIN station_records s ON code = stationcode AND s.received_at <= r.received_at
QUALIFY row_number() OVER (PARTITION BY poll_id, pos ORDER BY s.received_at DESC, record_id DESC) = 1
