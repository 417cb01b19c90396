-- Each report once. updated_at is its time if that is standard; known_price is its price unless that is NaN.
SELECT *,
    CASE WHEN strftime(try_strptime(lastupdated, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S') = lastupdated
        THEN try_strptime(lastupdated, '%d/%m/%Y %H:%M:%S') END AS updated_at,
    CASE WHEN NOT isnan(price) THEN price END AS known_price,
    stationcode IS NOT NULL AND fueltype IS NOT NULL AS has_key,
    coalesce(isfinite(price) AND price > 0, false) AS is_valid
FROM (SELECT DISTINCT * FROM price_reports)
