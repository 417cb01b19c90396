SELECT * FROM saved_prices WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(price))
