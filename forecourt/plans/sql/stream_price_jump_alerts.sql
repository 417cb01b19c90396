-- uses: timed
WITH accepted AS (
    SELECT * FROM timed
    QUALIFY (updated_at <= max(updated_at) OVER (PARTITION BY stationcode, fueltype ORDER BY poll_id, pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE
), tracked AS (
    SELECT *, lag(price) OVER w AS old_price, lag(updated_at) OVER w AS old_updated_at FROM accepted
    WINDOW w AS (PARTITION BY stationcode, fueltype ORDER BY poll_id, pos)
)
SELECT poll_id, pos, stationcode, fueltype,
    CASE WHEN price > 1.1::DOUBLE * old_price THEN 'up'
        WHEN price < 0.9::DOUBLE * old_price THEN 'down' END AS direction,
    price, updated_at, old_price, old_updated_at
FROM tracked WHERE direction IS NOT NULL
