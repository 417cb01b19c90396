SELECT code, brandid, stationid, brand, name, address, isadblueavailable, location.latitude, location.longitude
FROM station_records WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY record_id DESC) = 1
