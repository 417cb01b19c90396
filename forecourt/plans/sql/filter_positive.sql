SELECT * FROM price_reports WHERE price > 0 AND NOT isnan(price)
