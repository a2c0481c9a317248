-- uses: export_records
SELECT carrier_id, carrier_name FROM export_records WHERE table_name = 'carriers'
