-- uses: reports
WITH unmatched AS (
    SELECT stationcode AS code, 'prices_only' AS side, received_at
    FROM reports ANTI JOIN station_records s ON s.code = stationcode
    UNION ALL
    SELECT code, 'stations_only', received_at FROM station_records ANTI JOIN reports ON code = stationcode
)
SELECT code, side, count(*) AS n_rows, min(received_at) AS first_seen, max(received_at) AS last_seen,
    (SELECT min(s.code) FROM station_records s
     WHERE side = 'prices_only' AND ltrim(trim(s.code, ' '), '0') = ltrim(trim(u.code, ' '), '0')) AS likely_code
FROM unmatched u WHERE code IS NOT NULL GROUP BY code, side
