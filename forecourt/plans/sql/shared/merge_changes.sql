-- uses: last_reports, last_saved
SELECT stationcode, fueltype, n.price, n.lastupdated, poll_id, pos,
    CASE WHEN row_id IS NULL THEN 'insert' ELSE 'update' END AS op,
    o.known_price AS old_price, o.lastupdated AS old_lastupdated
FROM last_reports n LEFT JOIN last_saved o USING (stationcode, fueltype)
WHERE row_id IS NULL OR o.known_price IS DISTINCT FROM n.known_price OR o.lastupdated IS DISTINCT FROM n.lastupdated
