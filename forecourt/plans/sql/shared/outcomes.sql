-- Each report with its current station and what cleaning makes of it.
-- uses: reports, stations
WITH joined AS (
    SELECT *, coalesce(
        (brandid || stationid || brand || name || address || fueltype || lastupdated) IS NOT NULL
        AND isadblueavailable IS NOT NULL
        AND NOT (isnan(latitude) OR isnan(longitude) OR isnan(price)), false) AS is_complete
    FROM reports LEFT JOIN stations ON code = stationcode
), grouped AS (
    SELECT *, min(pos) FILTER (is_complete) OVER (
        PARTITION BY poll_id, brand, stationid, address, fueltype, lastupdated) AS first_pos
    FROM joined
)
SELECT *, CASE
    WHEN code IS NULL THEN 'orphan'
    WHEN NOT is_complete THEN 'incomplete'
    WHEN first_pos < pos THEN 'duplicate'
    WHEN price <= 0 THEN 'not_positive'
    ELSE 'kept' END AS outcome
FROM grouped
