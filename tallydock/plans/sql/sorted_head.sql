SELECT *, row_number() OVER (ORDER BY line_no)::INT AS list_position FROM order_export QUALIFY list_position <= 5
