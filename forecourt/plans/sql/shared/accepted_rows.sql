-- What the publisher takes in: cleaned snapshots and uncleaned deltas.
-- uses: clean_pairs, pairs, applied_polls
SELECT r.*, base_poll_id,
    row_number() OVER (PARTITION BY poll_id, stationcode, fueltype ORDER BY pos DESC, station_pos DESC) = 1 AS is_last
FROM (
    SELECT * FROM clean_pairs WHERE kind = 'snapshot'
    UNION ALL
    SELECT * EXCLUDE (code) FROM pairs WHERE kind <> 'snapshot' AND stationcode IS NOT NULL AND fueltype IS NOT NULL
) r JOIN applied_polls USING (poll_id)
