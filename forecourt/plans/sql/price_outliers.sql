-- uses: reports
WITH priced AS (
    SELECT poll_id, pos, stationcode, fueltype, received_at::DATE AS report_date, price
    FROM reports WHERE fueltype IS NOT NULL AND is_valid
), medians AS (
    SELECT fueltype, report_date, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY fueltype, report_date
)
SELECT priced.*, median_price, CASE WHEN price < median_price THEN 'low' ELSE 'high' END AS direction
FROM priced JOIN medians USING (fueltype, report_date)
WHERE price < median_price / 2 OR price > median_price * 2
