-- uses: timed
WITH flagged AS (
    SELECT *, updated_at < max(updated_at) OVER (PARTITION BY stationcode, fueltype ORDER BY poll_id, pos) AS is_late
    FROM timed
)
SELECT stationcode, fueltype,
    last(price ORDER BY updated_at, poll_id, pos) AS newest_price, max(updated_at) AS newest_time,
    last(price ORDER BY poll_id, pos) AS arrived_price, last(updated_at ORDER BY poll_id, pos) AS arrived_time,
    arrived_time < newest_time AS overwritten, count(*) FILTER (is_late) AS n_late
FROM flagged GROUP BY stationcode, fueltype
