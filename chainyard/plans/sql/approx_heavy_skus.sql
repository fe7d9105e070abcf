-- The 20 SKUs on the most feed rows (ties by SKU), with their exact row counts.
SELECT sku_id, CAST(count(*) AS DOUBLE) AS approx_rows
FROM aug_feed WHERE sku_id IS NOT NULL
GROUP BY sku_id ORDER BY approx_rows DESC, sku_id LIMIT 20
