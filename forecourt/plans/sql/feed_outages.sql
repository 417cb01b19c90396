-- uses: responses
WITH numbered AS (
    SELECT *, count(*) FILTER (status IN ('empty', 'usable')) OVER (PARTITION BY feed_id ORDER BY poll_id) AS n_good
    FROM responses
), outages AS (
    SELECT min(poll_id) AS first_poll_id, feed_id, max(poll_id) AS last_poll_id, count(*) AS n_polls,
        count(*) FILTER (kind <> 'snapshot') AS n_lost_deltas, arg_min(requested_at, poll_id) AS started_at
    FROM numbered WHERE status IN ('failed', 'malformed') GROUP BY feed_id, n_good
)
SELECT o.*, arg_min(requested_at, poll_id) AS recovered_at,
    min(poll_id) FILTER (kind = 'snapshot' AND status = 'usable') AS repaired_by
FROM outages o LEFT JOIN responses r ON r.feed_id = o.feed_id AND poll_id > last_poll_id
GROUP BY ALL
