-- uses: reports
SELECT poll_id, pos, stationcode, fueltype, known_price AS price, lastupdated FROM reports WHERE has_key
QUALIFY row_number() OVER (PARTITION BY poll_id, stationcode, fueltype ORDER BY pos DESC) = 1
