-- uses: export_clean
-- One row per cleaned export line and data column, with the value as text.
FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no))::TEXT FROM export_clean)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
