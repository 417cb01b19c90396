-- uses: responses
SELECT poll_id, feed_id, kind, len(stations) AS n_stations, len(prices) AS n_prices
FROM responses WHERE status = 'usable'
