-- uses: snapshot_pairs, poll_contents
WITH earlier AS (
    SELECT s.*, c.* EXCLUDE (poll_id, feed_id) FROM snapshot_pairs s JOIN poll_contents c ON c.poll_id = prev_poll_id
), later AS (
    SELECT * FROM snapshot_pairs JOIN poll_contents USING (poll_id, feed_id)
)
SELECT poll_id, feed_id, prev_poll_id, stationcode, fueltype,
    CASE WHEN o.poll_id IS NULL THEN 'insert'
        WHEN n.poll_id IS NULL THEN 'delete'
        WHEN o.price IS DISTINCT FROM n.price OR o.lastupdated IS DISTINCT FROM n.lastupdated THEN 'update' END AS op,
    o.price AS old_price, o.lastupdated AS old_lastupdated, n.price AS new_price, n.lastupdated AS new_lastupdated
FROM earlier o FULL JOIN later n USING (poll_id, feed_id, prev_poll_id, stationcode, fueltype)
WHERE op IS NOT NULL
