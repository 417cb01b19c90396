-- uses: responses
SELECT poll_id, CASE WHEN kind = 'snapshot' THEN 'prices' ELSE 'prices/new' END AS endpoint,
    status, len(stations) AS n_stations, len(prices) AS n_prices
FROM responses
