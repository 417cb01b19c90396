-- uses: clean_pairs
SELECT * FROM clean_pairs
