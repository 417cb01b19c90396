-- uses: csv_lines
SELECT file_id,
    count(*) FILTER (line_kind = 'header') AS n_headers,
    count(*) FILTER (line_kind = 'row') AS n_rows,
    count(*) FILTER (line_kind = 'broken') AS n_broken,
    arg_min(line_kind, line_id) = 'header' AS starts_with_header,
    count(*) FILTER (line_kind = 'row' AND (f[4] = f[10]) IS NOT TRUE) AS n_code_mismatch,
    n_code_mismatch = 0 AS code_redundant
FROM csv_lines GROUP BY file_id
