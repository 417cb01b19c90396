-- uses: applied_polls, publisher_state, published
SELECT feed_id, max(poll_id) AS last_poll_id, max(base_poll_id) AS last_snapshot_id,
    (SELECT count(*) FROM publisher_state r WHERE r.feed_id = p.feed_id) AS n_state,
    (SELECT count(*) FROM published r WHERE r.feed_id = p.feed_id AND form = 'array') AS n_snapshot_records,
    (SELECT count(*) FROM published r WHERE r.feed_id = p.feed_id AND form = 'object') AS n_change_records
FROM applied_polls p GROUP BY feed_id
