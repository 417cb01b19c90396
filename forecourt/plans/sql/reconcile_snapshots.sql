-- uses: snapshot_pairs, poll_contents
WITH replayed AS (
    SELECT s.poll_id, stationcode, fueltype, price, lastupdated
    FROM snapshot_pairs s
    JOIN poll_contents c ON c.feed_id = s.feed_id AND c.poll_id >= prev_poll_id AND c.poll_id < s.poll_id
    QUALIFY row_number() OVER (PARTITION BY s.poll_id, stationcode, fueltype ORDER BY c.poll_id DESC) = 1
), compared AS (
    SELECT poll_id, CASE
        WHEN o.poll_id IS NULL THEN 'missed'
        WHEN n.poll_id IS NULL THEN 'withdrawn'
        WHEN o.price IS DISTINCT FROM n.price OR o.lastupdated IS DISTINCT FROM n.lastupdated THEN 'different'
        ELSE 'matching' END AS verdict
    FROM replayed o FULL JOIN poll_contents n USING (poll_id, stationcode, fueltype)
), counted AS (
    SELECT s.*, (SELECT count(*) FROM responses r WHERE r.feed_id = s.feed_id AND status = 'usable'
        AND r.poll_id > prev_poll_id AND r.poll_id < s.poll_id) AS n_deltas
    FROM snapshot_pairs s
)
SELECT counted.*,
    count(*) FILTER (verdict = 'matching') AS n_matching, count(*) FILTER (verdict = 'different') AS n_different,
    count(*) FILTER (verdict = 'missed') AS n_missed, count(*) FILTER (verdict = 'withdrawn') AS n_withdrawn
FROM counted LEFT JOIN compared USING (poll_id) GROUP BY ALL
