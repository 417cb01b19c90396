-- uses: merge_changes
SELECT * FROM merge_changes
