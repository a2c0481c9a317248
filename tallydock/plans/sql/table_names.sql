SELECT unnest(['warehouses', 'carriers', 'products', 'customers', 'orders', 'order_items', 'shipments']) AS table_name
