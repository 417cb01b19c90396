-- Every response with its status and, unless it failed or is malformed, the elements of its two arrays.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM feed_responses
), arrays AS (
    SELECT *, json_extract(doc, '$.stations[*]') AS stations, json_extract(doc, '$.prices[*]') AS prices
    FROM documents
), classified AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
            OR json_type(doc, '$.stations') NOT IN ('NULL', 'ARRAY')
            OR json_type(doc, '$.prices') NOT IN ('NULL', 'ARRAY')
            OR len(list_filter(list_concat(stations, prices), lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) > 0
            THEN 'malformed'
        WHEN len(stations) = 0 OR len(prices) = 0 THEN 'empty'
        ELSE 'usable' END AS status
    FROM arrays
)
SELECT poll_id, feed_id, kind, requested_at, body, status,
    CASE WHEN status IN ('empty', 'usable') THEN stations ELSE [] END AS stations,
    CASE WHEN status IN ('empty', 'usable') THEN prices ELSE [] END AS prices
FROM classified
