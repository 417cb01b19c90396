-- uses: requests
SELECT poll_id, feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY poll_id) AS poll_no,
    if(reason IS NULL, 'delta', 'snapshot') AS asked, status,
    if(kind = 'snapshot' AND status = 'usable', poll_id, earlier_base) AS base_poll_id,
    kind = 'snapshot' AND status = 'usable' OR reason IS NULL AND NOT is_lost AS in_sync
FROM requests
