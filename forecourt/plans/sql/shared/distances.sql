-- The great-circle distance between any two mapped stations that could be within 5 km.
-- uses: mapped
SELECT a.code, b.code AS other, 2 * 6371 * asin(least(1, sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS km
FROM mapped a JOIN mapped b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
WHERE a.code <> b.code
