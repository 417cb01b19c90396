-- uses: listed_prices
SELECT * EXCLUDE (status, n_stations) FROM listed_prices WHERE status = 'usable' AND kind <> 'snapshot'
