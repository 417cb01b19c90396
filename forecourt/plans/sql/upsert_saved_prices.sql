-- uses: last_reports, last_saved, stations
SELECT stationcode, fueltype, r.price, r.lastupdated, s.* EXCLUDE (code), NULL::BIGINT AS row_id, poll_id, pos,
    CASE WHEN o.row_id IS NULL THEN 'insert' ELSE 'replace' END AS action
FROM last_reports r LEFT JOIN last_saved o USING (stationcode, fueltype) LEFT JOIN stations s ON code = stationcode
UNION ALL BY NAME
SELECT * EXCLUDE (known_price), 'keep' AS action FROM last_saved ANTI JOIN last_reports USING (stationcode, fueltype)
