-- uses: points
WITH carried AS (
    SELECT stationcode, fueltype, updated_at::DATE + age::INT AS price_date, arg_max(price, updated_at) AS price
    FROM (SELECT *, unnest(range(7)) AS age FROM points) GROUP BY ALL
), days AS (
    SELECT fueltype, price_date, count(*) AS n_stations,
        min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
    FROM carried WHERE price_date <= (SELECT max(received_at)::DATE FROM price_reports) GROUP BY ALL
)
SELECT *, avg(mean_price) OVER (PARTITION BY fueltype ORDER BY price_date RANGE INTERVAL 6 DAY PRECEDING) AS mean_7d
FROM days
