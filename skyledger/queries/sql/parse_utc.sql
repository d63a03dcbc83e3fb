-- uses: parsed_rows
SELECT row_id, formatted_date, observed_at FROM parsed_rows
