-- uses: clean_observations
SELECT * EXCLUDE (row_id) FROM clean_observations
