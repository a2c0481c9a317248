SELECT *, if(year(ship_date) BETWEEN 2024 AND 2026, 'y' || year(ship_date), 'default') AS partition_name
FROM stored_shipments
