-- uses: responses
SELECT poll_id, feed_id, lag(poll_id) OVER (PARTITION BY feed_id ORDER BY poll_id) AS prev_poll_id
FROM responses WHERE status = 'usable' AND kind = 'snapshot'
QUALIFY prev_poll_id IS NOT NULL
