SELECT *, CASE WHEN NOT isnan(price) THEN price END AS known_price FROM saved_prices
QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY row_id DESC) = 1
