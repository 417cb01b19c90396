-- uses: last_in_poll, last_saved
SELECT *, lag(price) OVER w AS old_price, lag(lastupdated) OVER w AS old_lastupdated
FROM (FROM last_in_poll UNION ALL SELECT NULL, NULL, stationcode, fueltype, known_price, lastupdated FROM last_saved)
WINDOW w AS (PARTITION BY stationcode, fueltype ORDER BY poll_id NULLS FIRST)
QUALIFY row_number() OVER w > 1 AND (old_price IS DISTINCT FROM price OR old_lastupdated IS DISTINCT FROM lastupdated)
