-- The last valid price of each known station and fuel.
-- uses: reports, stations
SELECT stationcode, fueltype, price, received_at, s.*
FROM reports JOIN stations s ON code = stationcode
WHERE has_key AND is_valid
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY poll_id DESC, pos DESC) = 1
