-- uses: documents
SELECT origin, origin_id, item_pos, topic, received_at, form,
    e ->> 'brandid' AS brandid,
    e ->> 'stationid' AS stationid,
    e ->> 'brand' AS brand,
    e ->> 'name' AS name,
    e ->> 'address' AS address,
    CASE WHEN json_type(e, 'isAdBlueAvailable') = 'BOOLEAN'
        THEN (e ->> 'isAdBlueAvailable') = 'true' END AS isadblueavailable,
    CASE WHEN json_type(e, '$."location.latitude"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(e ->> '$."location.latitude"' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(e, '$."location.longitude"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(e ->> '$."location.longitude"' AS DOUBLE) END AS longitude,
    e ->> 'stationcode' AS stationcode,
    e ->> 'fueltype' AS fueltype,
    CASE WHEN json_type(e, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR regexp_full_match(e ->> 'price', '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        THEN TRY_CAST(e ->> 'price' AS DOUBLE) END AS price,
    e ->> 'lastupdated' AS lastupdated
FROM (SELECT *, unnest(items) AS e, unnest(range(len(items))) AS item_pos FROM documents)
