-- uses: publisher_state
SELECT * FROM publisher_state
