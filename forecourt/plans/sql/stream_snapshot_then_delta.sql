-- uses: applied_polls, accepted_rows, published
SELECT feed_id, poll_id, base_poll_id,
    (SELECT count(*) FROM accepted_rows r WHERE r.poll_id = p.poll_id AND is_last) AS n_saved,
    (SELECT count(*) FROM published r WHERE r.poll_id = p.poll_id) AS n_published
FROM applied_polls p
