-- uses: last_reports
SELECT poll_id, pos, stationcode, fueltype, price, lastupdated FROM last_reports
