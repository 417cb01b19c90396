SELECT msg_id, topic, octet_length(payload) AS payload_bytes, sha256(payload) AS payload_sha256
FROM topic_messages WHERE topic = 'fuel/all'
