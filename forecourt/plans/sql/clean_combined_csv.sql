-- uses: csv_rows, time_readings
WITH complete AS (
    SELECT * FROM csv_rows WHERE COLUMNS(*) IS NOT NULL
), firsts AS (
    SELECT * REPLACE (CASE WHEN NOT bool_and(code = stationcode) OVER (PARTITION BY file_id) THEN code END AS code)
    FROM complete
    QUALIFY row_number() OVER (
        PARTITION BY file_id, brand, stationid, address, fueltype, lastupdated ORDER BY line_id) = 1
)
SELECT firsts.* REPLACE (dayfirst_time AS lastupdated) FROM firsts JOIN time_readings USING (lastupdated)
WHERE price > 0
