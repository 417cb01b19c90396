-- The accepted rows that the publisher sends out.
-- uses: accepted_rows
WITH quoted AS (
    SELECT *, {'price': CASE WHEN NOT isnan(price) THEN price END, 'time': lastupdated} AS quote FROM accepted_rows
)
SELECT * FROM quoted WHERE kind = 'snapshot'
UNION ALL
SELECT * FROM quoted WHERE is_last
WINDOW w AS (PARTITION BY base_poll_id, stationcode, fueltype ORDER BY poll_id)
QUALIFY row_number() OVER w > 1 AND lag(quote) OVER w IS DISTINCT FROM quote
