-- uses: documents
SELECT msg_id, CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
    WHEN NOT is_text THEN 'not_utf8' ELSE 'malformed' END AS reason
FROM documents d JOIN topic_messages ON msg_id = origin_id WHERE d.topic = 'fuel/all' AND items IS NULL
