-- uses: last_reports, last_saved
SELECT stationcode, fueltype, o.known_price AS old_price, o.lastupdated AS old_lastupdated,
    n.known_price AS new_price, n.lastupdated AS new_lastupdated
FROM last_saved o JOIN last_reports n USING (stationcode, fueltype)
