-- uses: requests
SELECT poll_id, feed_id, reason IS NOT NULL AS asks_snapshot, if(asks_snapshot, 'prices', 'prices/new') AS endpoint,
    reason, lost_poll_id, asks_snapshot = (kind = 'snapshot') AS as_recorded
FROM requests
