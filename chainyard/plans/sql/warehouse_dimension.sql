-- Distinct warehouses with key and location present, sorted.
SELECT DISTINCT warehouse_id, location FROM aug_feed
WHERE warehouse_id IS NOT NULL AND location IS NOT NULL
ORDER BY warehouse_id, location
