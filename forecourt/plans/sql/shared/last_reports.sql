-- uses: reports
SELECT * FROM reports WHERE has_key
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY poll_id DESC, pos DESC) = 1
