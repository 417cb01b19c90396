-- uses: responses
SELECT poll_id, pos, feed_id, kind, status, n_stations,
    e ->> 'stationcode' AS stationcode,
    e ->> 'fueltype' AS fueltype,
    CASE WHEN json_type(e, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR regexp_full_match(e ->> 'price', '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        THEN TRY_CAST(e ->> 'price' AS DOUBLE) END AS price,
    e ->> 'lastupdated' AS lastupdated
FROM (SELECT *, len(stations) AS n_stations, unnest(prices) AS e, unnest(range(len(prices))) AS pos FROM responses)
