-- uses: last_reports, wire_records
WITH replica AS (
    SELECT *, CASE WHEN NOT isnan(price) THEN price END AS known_price FROM wire_records
    WHERE (origin = 'file' OR topic = 'fuel/all') AND stationcode IS NOT NULL AND fueltype IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stationcode, fueltype ORDER BY origin = 'message' DESC, origin_id DESC, item_pos DESC) = 1
)
SELECT stationcode, fueltype,
    CASE WHEN origin IS NULL THEN 'missing'
        WHEN poll_id IS NULL THEN 'extra'
        WHEN s.known_price IS DISTINCT FROM r.known_price OR s.lastupdated IS DISTINCT FROM r.lastupdated
        THEN 'different' END AS drift,
    s.known_price AS source_price, s.lastupdated AS source_lastupdated,
    r.known_price AS subscriber_price, r.lastupdated AS subscriber_lastupdated
FROM last_reports s FULL JOIN replica r USING (stationcode, fueltype)
WHERE drift IS NOT NULL
