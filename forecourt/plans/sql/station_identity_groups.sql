WITH RECURSIVE clues AS (
    SELECT DISTINCT code, unnest([
        'id ' || nullif(stationid, ''),
        'address ' || nullif(regexp_replace(lower(trim(address, ' ')), ' +', ' ', 'g'), '')]) AS clue
    FROM station_records WHERE code IS NOT NULL
), reachable (code, other) AS (
    SELECT code, code FROM clues
    UNION
    SELECT r.code, b.code FROM reachable r JOIN clues a ON a.code = r.other JOIN clues b ON b.clue = a.clue
)
SELECT code, min(other) AS site_code, count(*) AS n_codes FROM reachable GROUP BY code
