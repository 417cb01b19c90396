-- uses: merged
SELECT *, row_number() OVER (ORDER BY poll_id NULLS FIRST, pos, row_id) AS state_pos FROM merged
