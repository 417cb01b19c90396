-- Every payload and state file, with its records if it is readable.
WITH texts AS (
    SELECT 'message' AS origin, msg_id AS origin_id, topic, received_at, TRY(decode(payload)) AS text
    FROM topic_messages
    UNION ALL
    SELECT 'file', file_id, NULL, NULL, content FROM state_files
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM texts
), listed AS (
    SELECT *, lower(json_type(doc)) AS form,
        CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN json_extract(doc, '$[*]') END AS items
    FROM parsed
)
SELECT origin, origin_id, topic, received_at, form, text IS NOT NULL AS is_text,
    CASE WHEN len(list_filter(items, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0 THEN items END AS items
FROM listed
