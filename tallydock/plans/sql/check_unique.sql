-- uses: entity_carriers
SELECT carrier_name, count(*) AS carrier_count, list(carrier_id ORDER BY carrier_id) AS carrier_ids
FROM (FROM stored_carriers UNION FROM entity_carriers)
WHERE carrier_id IS NOT NULL AND carrier_name IS NOT NULL
GROUP BY ALL
HAVING carrier_count > 1
