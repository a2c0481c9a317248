-- uses: csv_scan
SELECT file_name, customer_country, count(*) AS row_count FROM csv_scan GROUP BY ALL
