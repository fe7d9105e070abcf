-- Feed (warehouse, location) pairs that the shipped warehouse list does not hold.
WITH pairs AS (
  SELECT warehouse_id, location, count(*) AS rows FROM aug_feed
  WHERE warehouse_id IS NOT NULL AND location IS NOT NULL GROUP BY ALL
), listed AS (
  SELECT warehouse_id, list_sort(list(DISTINCT location)) AS listed
  FROM warehouse_list WHERE location IS NOT NULL GROUP BY warehouse_id
)
SELECT p.warehouse_id, p.location, coalesce(l.listed, []::VARCHAR[]) AS listed, p.rows
FROM pairs p LEFT JOIN listed l ON p.warehouse_id = l.warehouse_id
WHERE NOT EXISTS (SELECT 1 FROM warehouse_list w WHERE w.warehouse_id = p.warehouse_id AND w.location = p.location)
