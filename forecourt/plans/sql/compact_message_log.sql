-- uses: wire_records
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY topic, stationcode, fueltype ORDER BY origin_id DESC, item_pos DESC) = 1 AS is_kept
    FROM wire_records WHERE origin = 'message'
)
SELECT origin_id AS msg_id, topic, count(*) AS n_records, count(*) FILTER (is_kept) AS n_kept,
    list(item_pos ORDER BY item_pos) FILTER (is_kept) AS kept_positions
FROM ranked GROUP BY ALL HAVING n_kept > 0
