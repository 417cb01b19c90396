-- uses: offers, mapped
SELECT cells_per_degree,
    floor(latitude * cells_per_degree)::BIGINT AS cell_y, floor(longitude * cells_per_degree)::BIGINT AS cell_x,
    fueltype, count(*) AS n_stations, min(price) AS min_price, avg(price) AS mean_price,
    count(*) FILTER (isadblueavailable) AS n_adblue
FROM (SELECT *, unnest([1, 10]) AS cells_per_degree FROM offers SEMI JOIN mapped USING (code))
GROUP BY ALL
