-- uses: check_not_null, check_range, check_allowed_values
FROM check_range UNION ALL BY NAME FROM check_allowed_values UNION ALL BY NAME FROM check_not_null
