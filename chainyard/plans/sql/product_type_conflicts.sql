-- SKUs with several types in feed and list together, or missing from the list.
WITH f AS (
  SELECT sku_id, list_sort(list(DISTINCT product_type) FILTER (WHERE product_type IS NOT NULL)) AS feed_types
  FROM aug_feed WHERE sku_id IS NOT NULL GROUP BY sku_id
), l AS (
  SELECT sku_id, list_sort(list(DISTINCT product_type) FILTER (WHERE product_type IS NOT NULL)) AS list_types
  FROM product_list WHERE sku_id IS NOT NULL GROUP BY sku_id
)
SELECT f.sku_id, f.feed_types, coalesce(l.list_types, []::VARCHAR[]) AS list_types, l.sku_id IS NOT NULL AS listed
FROM f LEFT JOIN l ON f.sku_id = l.sku_id
WHERE l.sku_id IS NULL OR len(list_distinct(list_concat(f.feed_types, coalesce(l.list_types, [])))) >= 2
