-- uses: points
WITH held AS (
    SELECT *, least(lead(updated_at) OVER (PARTITION BY stationcode, fueltype ORDER BY updated_at),
        updated_at + INTERVAL 7 DAY) AS held_until
    FROM points
), weeks AS (
    SELECT *, date_trunc('week', updated_at)::DATE + unnest([0, 7]) AS week_start FROM held
), parts AS (
    SELECT *, date_diff('second', greatest(updated_at, week_start), least(held_until, week_start + 7)) AS covered
    FROM weeks
)
SELECT stationcode, fueltype, week_start, sum(covered)::BIGINT AS seconds_covered,
    sum(price * covered) / sum(covered) AS mean_price
FROM parts WHERE covered > 0 GROUP BY ALL
