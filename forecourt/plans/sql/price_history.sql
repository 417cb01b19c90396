-- uses: points
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY updated_at)
        - row_number() OVER (PARTITION BY stationcode, fueltype, price ORDER BY updated_at) AS island
    FROM points
), periods AS (
    SELECT stationcode, fueltype, price, island, min(updated_at) AS valid_from, count(*) AS n_points
    FROM islands GROUP BY ALL
)
SELECT stationcode, fueltype, valid_from,
    lead(valid_from) OVER (PARTITION BY stationcode, fueltype ORDER BY valid_from) AS valid_to, price, n_points
FROM periods
