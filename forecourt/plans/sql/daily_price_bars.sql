-- uses: points
SELECT stationcode, fueltype, updated_at::DATE AS price_date,
    arg_min(price, updated_at) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, updated_at) AS close_price, count(*) AS n_points
FROM points GROUP BY ALL
