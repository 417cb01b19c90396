-- uses: last_reports, last_saved
SELECT stationcode, fueltype,
    CASE WHEN row_id IS NULL THEN 'new'
        WHEN poll_id IS NULL THEN 'not_reported'
        WHEN o.known_price IS DISTINCT FROM n.known_price OR o.lastupdated IS DISTINCT FROM n.lastupdated THEN 'changed'
        ELSE 'unchanged' END AS status,
    o.known_price AS old_price, o.lastupdated AS old_lastupdated,
    n.known_price AS new_price, n.lastupdated AS new_lastupdated
FROM last_saved o FULL JOIN last_reports n USING (stationcode, fueltype)
