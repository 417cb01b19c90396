-- uses: stations, listed_stations
SELECT code, brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude,
    CASE WHEN poll_id IS NULL THEN 'archive' ELSE 'response' END AS origin
FROM (FROM stations UNION ALL BY NAME FROM listed_stations)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY poll_id DESC NULLS LAST, station_pos DESC) = 1
