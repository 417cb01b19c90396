-- uses: responses, pairs, complete_pairs, distinct_pairs, clean_pairs
SELECT poll_id, feed_id, status, len(stations) AS n_stations, len(prices) AS n_prices,
    (SELECT count(*) FROM pairs p WHERE p.poll_id = r.poll_id AND code IS NULL) AS n_orphans,
    (SELECT count(*) FROM pairs p WHERE p.poll_id = r.poll_id AND code IS NOT NULL) AS n_joined,
    (SELECT count(*) FROM complete_pairs p WHERE p.poll_id = r.poll_id) AS n_complete,
    (SELECT count(*) FROM distinct_pairs p WHERE p.poll_id = r.poll_id) AS n_distinct,
    (SELECT count(*) FROM clean_pairs p WHERE p.poll_id = r.poll_id) AS n_saved
FROM responses r
