SELECT poll_id, feed_id,
    CASE WHEN kind = 'snapshot' THEN 'prices' ELSE 'prices/new' END AS endpoint,
    strftime(requested_at, '%d/%m/%Y %I:%M:%S %p') AS request_timestamp,
    coalesce(http_status < 400, false) AS ok,
    CASE WHEN ok THEN strlen(body) END AS body_bytes,
    CASE WHEN ok THEN sha256(body) END AS body_sha256,
    CASE WHEN NOT ok THEN error_text END AS error_text
FROM feed_responses
