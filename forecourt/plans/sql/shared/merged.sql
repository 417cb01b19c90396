-- uses: saved_and_new
SELECT * EXCLUDE (is_new) FROM saved_and_new
QUALIFY row_number() OVER (
    PARTITION BY stationcode, fueltype ORDER BY is_new DESC, poll_id DESC, pos DESC, row_id DESC) = 1
