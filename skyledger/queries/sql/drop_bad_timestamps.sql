-- uses: parsed_rows
SELECT * FROM parsed_rows WHERE observed_at IS NOT NULL
