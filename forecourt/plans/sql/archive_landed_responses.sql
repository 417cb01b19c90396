-- uses: responses
SELECT poll_id, feed_id, kind, http_status, if(poll_id >= base_poll_id, 'live', 'archive') AS tier,
    requested_at::DATE AS poll_date, sha256(body) AS body_sha256
FROM feed_responses LEFT JOIN (
    SELECT feed_id, max(poll_id) AS base_poll_id FROM responses WHERE kind = 'snapshot' AND status = 'usable' GROUP BY 1
) USING (feed_id)
