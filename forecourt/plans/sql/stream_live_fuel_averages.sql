-- uses: wire_records
WITH live AS (
    SELECT * FROM wire_records
    WHERE topic = 'fuel/all' AND stationcode IS NOT NULL AND fueltype IS NOT NULL AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY origin_id DESC, item_pos DESC) = 1
)
SELECT fueltype, count(*) AS n_stations, min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price,
    first(stationcode ORDER BY price, stationcode) AS cheapest_code
FROM live GROUP BY fueltype
