SELECT line_no, customer_id, coalesce(e.email, 'Not Given') AS email, e.email IS NULL AS was_missing FROM order_export e
