-- uses: export_records
SELECT order_id, customer_id, warehouse_id, order_date, order_status FROM export_records WHERE table_name = 'orders'
