-- uses: reports
SELECT poll_id, pos, received_at, stationcode, fueltype, known_price AS price, lastupdated FROM reports WHERE has_key
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype, known_price, lastupdated ORDER BY poll_id, pos) = 1
