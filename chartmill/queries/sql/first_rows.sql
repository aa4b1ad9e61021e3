-- uses: clean_rows
-- The clean row that fixes each track's attributes.
SELECT * FROM clean_rows QUALIFY row_seq = min(row_seq) OVER (PARTITION BY track_id)
