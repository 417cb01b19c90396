-- uses: last_saved
SELECT * EXCLUDE (known_price) FROM last_saved
