-- uses: pairs
SELECT * FROM pairs
