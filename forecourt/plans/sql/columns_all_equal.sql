-- uses: csv_rows
SELECT file_id, bool_and(code = stationcode) AS all_equal FROM csv_rows WHERE COLUMNS(*) IS NOT NULL GROUP BY file_id
