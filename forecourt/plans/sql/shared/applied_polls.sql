-- The usable responses of each feed from its first snapshot on, with the snapshot that each builds on.
-- uses: responses
SELECT poll_id, feed_id, kind,
    max(poll_id) FILTER (kind = 'snapshot') OVER (PARTITION BY feed_id ORDER BY poll_id) AS base_poll_id
FROM responses WHERE status = 'usable'
QUALIFY base_poll_id IS NOT NULL
