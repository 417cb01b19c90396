WITH gaps AS (
    SELECT stationcode, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY stationcode ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT stationcode, received_at FROM price_reports WHERE stationcode IS NOT NULL)
), measured AS (
    SELECT *,
        epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM price_reports))) - epoch_us(silent_from) AS micros
    FROM gaps
)
SELECT stationcode, silent_from, resumed_at, micros // 3600000000 AS silent_hours
FROM measured WHERE micros > 168 * 3600000000
