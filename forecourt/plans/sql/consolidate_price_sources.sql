-- uses: reports, listed_prices, wire_records
WITH seen AS (
    SELECT 'report' AS source, stationcode, fueltype, price, lastupdated FROM reports
    UNION ALL SELECT 'response', stationcode, fueltype, price, lastupdated FROM listed_prices WHERE status = 'usable'
    UNION ALL SELECT 'saved', stationcode, fueltype, price, lastupdated FROM saved_prices
    UNION ALL SELECT origin, stationcode, fueltype, price, lastupdated FROM wire_records
    WHERE origin = 'file' OR topic = 'fuel/all'
)
SELECT stationcode, fueltype, try_strptime(lastupdated, '%d/%m/%Y %H:%M:%S') AS updated_at, price,
    count(*) FILTER (source = 'report') AS n_reports,
    count(*) FILTER (source = 'response') AS n_responses,
    count(*) FILTER (source = 'message') AS n_messages,
    count(*) FILTER (source = 'saved') AS n_saved,
    count(*) FILTER (source = 'file') AS n_state_files
FROM seen
WHERE stationcode IS NOT NULL AND fueltype IS NOT NULL AND isfinite(price) AND price > 0
    AND regexp_full_match(lastupdated, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d') AND updated_at IS NOT NULL
GROUP BY ALL
