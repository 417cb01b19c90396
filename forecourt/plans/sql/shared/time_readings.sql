-- The strict and the lenient reading of every time text in the archive, the saved state and the CSV exports.
-- uses: csv_rows
WITH tidied AS (
    SELECT lastupdated, regexp_replace(trim(lastupdated, ' '), ': +', ':', 'g') AS tidy
    FROM (
        SELECT lastupdated FROM price_reports
        UNION SELECT lastupdated FROM saved_prices
        UNION SELECT lastupdated FROM csv_rows
    )
)
SELECT lastupdated,
    CASE WHEN regexp_full_match(lastupdated, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
        THEN try_strptime(lastupdated, '%d/%m/%Y %H:%M:%S') END AS strict_time,
    CASE WHEN regexp_full_match(tidy, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?|\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
        THEN try_strptime(tidy, [
            '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])
        END AS dayfirst_time
FROM tidied
