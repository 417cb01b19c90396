-- uses: offers
SELECT stationcode, brand, name, address, latitude, longitude,
    max(price) FILTER (fueltype = 'R91') AS price_r91,
    max(price) FILTER (fueltype = 'ET10') AS price_et10,
    max(price) FILTER (fueltype = 'P95') AS price_p95,
    max(price) FILTER (fueltype = 'P98') AS price_p98,
    max(price) FILTER (fueltype = 'DSL') AS price_dsl,
    count(*) AS n_fuels, max(received_at) AS last_received_at
FROM offers GROUP BY ALL
