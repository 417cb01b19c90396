-- uses: mapped, distances
WITH RECURSIVE reachable (code, other) AS (
    SELECT code, code FROM mapped
    UNION
    SELECT r.code, d.other FROM reachable r JOIN distances d ON d.code = r.other AND km <= 2
)
SELECT code, min(other) AS market_code, count(*) AS n_stations,
    (SELECT count(*) FROM distances d WHERE d.code = r.code AND km <= 2) AS n_neighbours
FROM reachable r GROUP BY code
