-- uses: offers, mapped, distances
WITH rivals AS (
    SELECT d.code AS stationcode, fueltype, count(*) AS n, avg(price) AS mean_rival_price,
        first(other ORDER BY price, other) AS cheapest_code, min(price) AS cheapest_price
    FROM distances d JOIN offers o ON o.code = other WHERE km <= 5 GROUP BY d.code, fueltype
)
SELECT stationcode, fueltype, price, coalesce(n, 0) AS n_rivals, mean_rival_price, cheapest_code, cheapest_price
FROM offers SEMI JOIN mapped USING (code) LEFT JOIN rivals USING (stationcode, fueltype)
