-- uses: sent_rows, responses
WITH winners AS (
    SELECT * FROM sent_rows
    QUALIFY row_number() OVER (PARTITION BY stationcode, fueltype ORDER BY poll_id DESC, pos DESC, station_pos DESC) = 1
), raw AS (
    SELECT winners.*, prices[pos + 1] AS p, stations[nullif(station_pos, -1) + 1] AS s
    FROM winners JOIN responses USING (poll_id)
)
SELECT stationcode, fueltype, CASE WHEN isfinite(price) THEN price END AS price, lastupdated,
    brandid, stationid, brand, name, address, isadblueavailable,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    p ->> 'unit' AS unit,
    CASE WHEN json_type(s, '$.hours.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN nullif((s ->> '$.hours.open')::DOUBLE, 'NaN') END AS hours_open,
    CASE WHEN json_type(s, '$.hours.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN nullif((s ->> '$.hours.close')::DOUBLE, 'NaN') END AS hours_close
FROM raw
