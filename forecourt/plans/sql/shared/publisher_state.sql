-- uses: accepted_rows, applied_polls
SELECT feed_id, stationcode, fueltype, price, lastupdated,
    brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude, poll_id, pos
FROM accepted_rows
WHERE base_poll_id IN (SELECT max(base_poll_id) FROM applied_polls GROUP BY feed_id) AND is_last
QUALIFY row_number() OVER (PARTITION BY feed_id, stationcode, fueltype ORDER BY poll_id DESC) = 1
