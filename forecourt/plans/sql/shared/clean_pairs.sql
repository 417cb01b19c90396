-- uses: distinct_pairs
SELECT * FROM distinct_pairs WHERE price > 0
