-- uses: timed
SELECT stationcode, fueltype, updated_at, price FROM timed
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype, updated_at ORDER BY poll_id DESC, pos DESC) = 1
