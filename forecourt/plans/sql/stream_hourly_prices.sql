-- uses: reports, stations
SELECT date_trunc('hour', updated_at) AS hour_start, fueltype, brand, count(*) AS n_reports,
    min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM reports LEFT JOIN stations ON code = stationcode
WHERE fueltype IS NOT NULL AND is_valid AND updated_at IS NOT NULL GROUP BY ALL
