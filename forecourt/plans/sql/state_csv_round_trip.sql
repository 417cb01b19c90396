SELECT * FROM saved_prices
