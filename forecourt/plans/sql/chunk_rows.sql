SELECT *, (ordinal - 1) // 2000 + 1 AS batch_no
FROM (SELECT row_id, stationcode, fueltype, row_number() OVER (ORDER BY row_id) AS ordinal FROM saved_prices)
