-- uses: points, stations
WITH rises AS (
    SELECT *, regexp_extract(address, '([0-9]+) *$', 1) AS postcode
    FROM points JOIN stations ON code = stationcode WHERE postcode <> ''
    QUALIFY price > 1.05::DOUBLE * lag(price) OVER (PARTITION BY stationcode, fueltype ORDER BY updated_at)
), flagged AS (
    SELECT *, updated_at - INTERVAL 48 HOUR
        > lag(updated_at) OVER (PARTITION BY postcode, fueltype ORDER BY updated_at) AS is_start
    FROM rises
), waves AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY postcode, fueltype ORDER BY updated_at) AS wave FROM flagged
)
SELECT postcode, fueltype, min(updated_at) AS started_at, max(updated_at) AS ended_at,
    count(DISTINCT code) AS n_stations,
    first(code ORDER BY updated_at, code) AS leader_code, first(brand ORDER BY updated_at, code) AS leader_brand
FROM waves GROUP BY postcode, fueltype, wave HAVING n_stations >= 2
