-- uses: responses
SELECT poll_id, feed_id, row_number() OVER w AS poll_no, status,
    max(poll_id) FILTER (kind = 'snapshot' AND status = 'usable') OVER w AS base_poll_id,
    base_poll_id IS NOT NULL AND (base_poll_id
        < max(poll_id) FILTER (kind <> 'snapshot' AND status IN ('failed', 'malformed')) OVER w) IS NOT TRUE AS in_sync
FROM responses WINDOW w AS (PARTITION BY feed_id ORDER BY poll_id)
