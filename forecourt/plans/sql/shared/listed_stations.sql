-- uses: responses
SELECT poll_id, feed_id, kind, station_pos,
    e ->> 'code' AS code,
    e ->> 'brandid' AS brandid,
    e ->> 'stationid' AS stationid,
    e ->> 'brand' AS brand,
    e ->> 'name' AS name,
    e ->> 'address' AS address,
    CASE WHEN json_type(e, 'isAdBlueAvailable') = 'BOOLEAN'
        THEN (e ->> 'isAdBlueAvailable') = 'true' END AS isadblueavailable,
    CASE WHEN json_type(e, '$.location.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(e ->> '$.location.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(e, '$.location.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(e ->> '$.location.longitude' AS DOUBLE) END AS longitude
FROM (SELECT *, unnest(stations) AS e, unnest(range(len(stations))) AS station_pos FROM responses)
