-- uses: last_in_poll
WITH changes AS (
    SELECT stationcode, fueltype, price, lastupdated, poll_id, pos,
        CASE WHEN row_number() OVER w = 1 THEN 'insert' ELSE 'update' END AS op,
        lag(price) OVER w AS old_price, lag(lastupdated) OVER w AS old_lastupdated
    FROM last_in_poll
    WINDOW w AS (PARTITION BY stationcode, fueltype ORDER BY poll_id)
    QUALIFY op = 'insert' OR old_price IS DISTINCT FROM price OR old_lastupdated IS DISTINCT FROM lastupdated
)
SELECT *, row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY poll_id) AS change_no FROM changes
