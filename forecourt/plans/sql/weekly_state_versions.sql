-- uses: reports
WITH cutoffs AS (SELECT DISTINCT date_trunc('week', received_at)::DATE + 7 AS as_of FROM reports)
SELECT as_of, stationcode, fueltype, price, lastupdated, poll_id, pos, received_at < as_of - 7 AS carried
FROM cutoffs JOIN reports ON received_at < as_of WHERE has_key
QUALIFY row_number() OVER (PARTITION BY as_of, stationcode, fueltype ORDER BY poll_id DESC, pos DESC) = 1
