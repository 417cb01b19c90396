-- uses: merge_changes
SELECT * EXCLUDE (op) FROM merge_changes WHERE op = 'update'
