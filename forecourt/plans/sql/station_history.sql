WITH records AS (
    SELECT code, record_id, received_at, struct_pack(brandid, stationid, brand, name, address, isadblueavailable,
        latitude := location.latitude, longitude := location.longitude) AS details
    FROM station_records WHERE code IS NOT NULL
), flagged AS (
    SELECT *, details IS DISTINCT FROM lag(details) OVER (PARTITION BY code ORDER BY record_id) AS is_start FROM records
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY code ORDER BY record_id) AS version_no FROM flagged
), versions AS (
    SELECT code, version_no, details, arg_min(received_at, record_id) AS valid_from, count(*) AS n_records
    FROM numbered GROUP BY ALL
)
SELECT code, version_no, details.*, valid_from,
    lead(valid_from) OVER (PARTITION BY code ORDER BY version_no) AS valid_to, n_records
FROM versions
