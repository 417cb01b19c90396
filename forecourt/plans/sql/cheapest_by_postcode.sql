-- uses: offers
SELECT postcode, fueltype,
    row_number() OVER (PARTITION BY postcode, fueltype ORDER BY price, stationcode) AS price_rank,
    stationcode, name, price, count(*) OVER (PARTITION BY postcode, fueltype) AS n_stations
FROM (SELECT *, regexp_extract(address, '([0-9]+) *$', 1) AS postcode FROM offers)
WHERE postcode <> ''
QUALIFY price_rank <= 3
