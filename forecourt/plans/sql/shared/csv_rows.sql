-- uses: csv_lines
WITH numbered AS (
    SELECT *, list_transform(f, lambda v: CASE
        WHEN regexp_full_match(v, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN TRY_CAST(v AS DOUBLE) END) AS n
    FROM csv_lines WHERE line_kind = 'row'
)
SELECT line_id, file_id, f[4] AS code, f[1] AS brandid, f[2] AS stationid, f[3] AS brand, f[5] AS name,
    f[6] AS address, CASE lower(f[7]) WHEN 'true' THEN true WHEN 'false' THEN false END AS isadblueavailable,
    n[8] AS latitude, n[9] AS longitude, f[10] AS stationcode, f[11] AS fueltype, n[12] AS price, f[13] AS lastupdated
FROM numbered
