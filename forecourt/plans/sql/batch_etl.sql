-- uses: clean_pairs
SELECT * REPLACE (CASE WHEN regexp_full_match(lastupdated, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
    THEN try_strptime(lastupdated, '%d/%m/%Y %H:%M:%S') END AS lastupdated)
FROM clean_pairs WHERE kind = 'snapshot'
