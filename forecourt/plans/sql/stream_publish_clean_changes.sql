-- uses: clean_pairs, applied_polls
WITH reduced AS (
    SELECT * FROM clean_pairs JOIN applied_polls USING (poll_id, feed_id, kind)
    QUALIFY row_number() OVER (PARTITION BY poll_id, stationcode, fueltype ORDER BY pos DESC, station_pos DESC) = 1
), tracked AS (
    SELECT *, lag(price) OVER w AS old_price, lag(lastupdated) OVER w AS old_lastupdated FROM reduced
    WINDOW w AS (PARTITION BY base_poll_id, stationcode, fueltype ORDER BY poll_id)
)
SELECT poll_id, feed_id,
    CASE WHEN kind = 'snapshot' THEN 'snapshot'
        WHEN old_price IS NULL THEN 'insert'
        WHEN old_price <> price OR old_lastupdated <> lastupdated THEN 'update' END AS op,
    stationcode, fueltype, price, lastupdated, old_price, old_lastupdated, brand, name
FROM tracked WHERE op IS NOT NULL
