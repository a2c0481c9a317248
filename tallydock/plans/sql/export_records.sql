-- uses: export_as_batch AS batch_lines, first_lines
-- The first line of every record of the flat export.
SELECT * FROM first_lines
