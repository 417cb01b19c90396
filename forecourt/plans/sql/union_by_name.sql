-- uses: saved_and_new
SELECT * FROM saved_and_new
