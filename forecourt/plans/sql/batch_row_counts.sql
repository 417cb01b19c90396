-- uses: documents
SELECT origin_id AS msg_id, topic, len(items) AS n_records FROM documents WHERE origin = 'message'
