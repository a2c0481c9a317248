-- uses: income_distribution, age_distribution
SELECT 'income_bucket' AS dimension_name, * RENAME (income_bucket AS bucket_label) FROM income_distribution
UNION ALL
SELECT 'age_group', * FROM age_distribution
