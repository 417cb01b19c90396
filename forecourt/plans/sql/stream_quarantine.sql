-- uses: responses, documents
SELECT 'response' AS origin, poll_id AS origin_id, status AS reason, strlen(body) AS raw_bytes
FROM responses WHERE status <> 'usable'
UNION ALL
SELECT origin, origin_id,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
        WHEN NOT is_text THEN 'not_utf8' ELSE 'malformed' END,
    octet_length(payload)
FROM documents JOIN topic_messages ON msg_id = origin_id WHERE origin = 'message' AND items IS NULL
