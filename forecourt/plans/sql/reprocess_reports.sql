-- uses: reports, stations, listed_stations
WITH versions AS (
    SELECT false AS is_new, * FROM stations
    UNION ALL BY NAME
    SELECT true AS is_new, * EXCLUDE (poll_id, feed_id, kind, station_pos)
    FROM (FROM stations UNION ALL BY NAME FROM listed_stations)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY poll_id DESC NULLS LAST, station_pos DESC) = 1
), joined AS (
    SELECT r.*, v.* EXCLUDE (is_new), coalesce(
        (brandid || stationid || brand || name || address || fueltype || lastupdated) IS NOT NULL
        AND isadblueavailable IS NOT NULL
        AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(price)), false) AS is_complete
    FROM (SELECT *, unnest([false, true]) AS is_new FROM reports) r
    LEFT JOIN versions v ON code = stationcode AND v.is_new = r.is_new
), judged AS (
    SELECT *, (brandid, stationid, brand, name, address, isadblueavailable, latitude, longitude) AS details, CASE
        WHEN code IS NULL THEN 'orphan'
        WHEN NOT is_complete THEN 'incomplete'
        WHEN pos > min(pos) FILTER (is_complete) OVER (
            PARTITION BY is_new, poll_id, brand, stationid, address, fueltype, lastupdated) THEN 'duplicate'
        WHEN price <= 0 THEN 'not_positive'
        ELSE 'kept' END AS outcome
    FROM joined
)
SELECT poll_id, pos, CASE
        WHEN o.outcome = n.outcome THEN 'refreshed'
        WHEN n.outcome = 'kept' THEN 'recovered'
        WHEN o.outcome = 'kept' THEN 'withdrawn'
        ELSE 'reclassified' END AS action,
    o.outcome AS old_outcome, n.outcome AS new_outcome, n.stationcode, n.fueltype, n.price, n.lastupdated,
    n.brandid, n.stationid, n.brand, n.name, n.address, n.isadblueavailable, n.latitude, n.longitude
FROM judged o JOIN judged n USING (poll_id, pos)
WHERE n.is_new AND NOT o.is_new AND (o.outcome <> n.outcome OR n.outcome = 'kept' AND o.details <> n.details)
