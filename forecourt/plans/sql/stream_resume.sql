-- uses: wire_records
WITH state AS (
    SELECT * FROM wire_records WHERE topic = 'fuel/all'
    QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY origin_id DESC, item_pos DESC) = 1
)
SELECT * EXCLUDE (origin, origin_id, item_pos, topic, received_at, form),
    row_number() OVER (ORDER BY origin_id, item_pos) AS state_pos
FROM state
