-- uses: export_records
SELECT product_id, product_name, category, unit_price FROM export_records WHERE table_name = 'products'
