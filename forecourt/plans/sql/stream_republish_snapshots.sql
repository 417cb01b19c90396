-- uses: clean_pairs, applied_polls
SELECT poll_id, row_number() OVER (PARTITION BY poll_id ORDER BY pos, station_pos) AS ordinal, feed_id,
    count(*) OVER (PARTITION BY poll_id) AS n_records,
    poll_id IN (SELECT max(base_poll_id) FROM applied_polls GROUP BY feed_id) AS is_current,
    * EXCLUDE (poll_id, pos, station_pos, feed_id, kind)
FROM clean_pairs WHERE kind = 'snapshot'
