-- uses: pairs
SELECT * FROM pairs WHERE code IS NOT NULL AND kind <> 'snapshot'
