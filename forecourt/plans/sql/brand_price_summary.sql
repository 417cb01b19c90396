-- uses: offers
SELECT fueltype, brand, grouping(brand) = 1 AS is_total, count(*) AS n_prices,
    min(price) AS min_price, median(price) AS median_price, avg(price) AS mean_price, max(price) AS max_price
FROM (SELECT fueltype, lower(trim(brand, ' ')) AS brand, price FROM offers)
GROUP BY GROUPING SETS ((fueltype, brand), (fueltype))
