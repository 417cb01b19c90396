WITH times AS (
    SELECT stationcode, fueltype, try_strptime(lastupdated, '%d/%m/%Y %H:%M:%S') AS updated_at,
        (SELECT max(received_at) FROM price_reports) AS now
    FROM (FROM price_reports UNION ALL BY NAME FROM saved_prices)
    WHERE stationcode IS NOT NULL AND fueltype IS NOT NULL
        AND regexp_full_match(lastupdated, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
), keys AS (
    SELECT stationcode, fueltype, now, max(updated_at) AS last_update FROM times WHERE updated_at <= now GROUP BY ALL
)
SELECT stationcode, fueltype, last_update, (epoch_us(now) - epoch_us(last_update)) // 86400000000 AS age_days,
    max(last_update) OVER (PARTITION BY stationcode) >= now - INTERVAL 168 HOUR AS station_active
FROM keys
QUALIFY last_update < now - INTERVAL 168 HOUR
