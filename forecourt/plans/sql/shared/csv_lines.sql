WITH split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS raw FROM combined_lines
)
SELECT line_id, file_id,
    CASE WHEN line_text = 'brandid,stationid,brand,code,name,address,isAdBlueAvailable,'
            || 'location.latitude,location.longitude,stationcode,fueltype,price,lastupdated' THEN 'header'
        WHEN len(raw) = 13 THEN 'row' ELSE 'broken' END AS line_kind,
    list_transform(raw, lambda f: CASE
        WHEN f[1] = '"' THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
        WHEN f <> '' THEN f END) AS f
FROM split
