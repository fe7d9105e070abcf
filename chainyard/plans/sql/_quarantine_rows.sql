-- One row per quarantined extract row with its reasons.
SELECT table_name, row_key, ['duplicate'] AS reasons FROM duplicates
UNION ALL
SELECT 'shipment', coalesce(shipment_id, ''), ['orphan'] FROM orphans
UNION ALL
SELECT table_name, row_key, list_sort(list(DISTINCT rule)) FROM broken GROUP BY table_name, row_key
