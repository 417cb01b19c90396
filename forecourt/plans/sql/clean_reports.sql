-- uses: outcomes
SELECT poll_id, pos, stationcode, fueltype, price, lastupdated, outcome,
    CASE WHEN outcome = 'duplicate' THEN first_pos END AS duplicate_of
FROM outcomes
