-- uses: last_saved, pairs
WITH deltas AS (
    SELECT *, CASE WHEN NOT isnan(price) THEN price END AS known_price FROM pairs
    WHERE kind <> 'snapshot' AND stationcode IS NOT NULL AND fueltype IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, stationcode, fueltype ORDER BY pos DESC, station_pos DESC) = 1
), steps AS (
    SELECT *, row_number() OVER w > 1 AND (
        lag(known_price) OVER w IS DISTINCT FROM known_price OR lag(lastupdated) OVER w IS DISTINCT FROM lastupdated
    ) AS is_published
    FROM (FROM last_saved UNION ALL BY NAME FROM deltas)
    WINDOW w AS (PARTITION BY stationcode, fueltype ORDER BY poll_id NULLS FIRST)
)
SELECT stationcode, fueltype, price, lastupdated,
    brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude, poll_id,
    count(*) FILTER (is_published) OVER (PARTITION BY stationcode, fueltype) AS n_published
FROM steps
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY poll_id DESC NULLS LAST) = 1
