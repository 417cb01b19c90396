-- What the poller asks for at each recorded poll, given only the feed's earlier ones.
-- uses: responses
WITH based AS (
    SELECT *, kind <> 'snapshot' AND status IN ('failed', 'malformed') AS is_lost,
        max(poll_id) FILTER (kind = 'snapshot' AND status = 'usable') OVER (
            PARTITION BY feed_id ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_base
    FROM responses
), losses AS (
    SELECT *, min(poll_id) FILTER (is_lost AND earlier_base IS NOT NULL) OVER (
        PARTITION BY feed_id, earlier_base ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS lost_poll_id
    FROM based
)
SELECT *, CASE WHEN earlier_base IS NULL THEN 'start' WHEN lost_poll_id IS NOT NULL THEN 'lost_delta' END AS reason
FROM losses
