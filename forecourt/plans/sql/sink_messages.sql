SELECT 'fuel/all' AS topic, (ordinal - 1) // 2000 + 1 AS batch_no, * EXCLUDE (row_id) REPLACE (
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    CASE WHEN isfinite(price) THEN price END AS price)
FROM (SELECT row_number() OVER (ORDER BY row_id) AS ordinal, * FROM saved_prices)
