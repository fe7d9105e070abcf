-- Units, revenue and promoted units by month and product type, with all subtotals.
WITH types AS (
  SELECT sku_id, arg_min(struct_pack(t := product_type), feed_row).t AS product_type FROM aug_feed GROUP BY sku_id),
readings AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, sku_id ORDER BY feed_row) AS rn FROM aug_feed)
  WHERE rn = 1 AND date IS NOT NULL AND sku_id IS NOT NULL AND price >= 0 AND units_sold >= 0
    AND (discount_percent IS NULL OR discount_percent BETWEEN 0 AND 100)),
sold AS (
  SELECT CAST(date_trunc('month', r.date) AS DATE) AS month, t.product_type, r.units_sold,
         r.units_sold * r.price * (1 - coalesce(r.discount_percent, 0) / 100) AS revenue,
         CASE WHEN r.discount_percent > 0 THEN r.units_sold ELSE 0 END AS promoted
  FROM readings r LEFT JOIN types t ON r.sku_id = t.sku_id)
SELECT 'month_type' AS level, month, product_type, CAST(sum(units_sold) AS BIGINT) AS units, sum(revenue) AS revenue,
       CAST(sum(promoted) AS BIGINT) AS promo_units FROM sold GROUP BY month, product_type
UNION ALL SELECT 'month', month, NULL, CAST(sum(units_sold) AS BIGINT), sum(revenue), CAST(sum(promoted) AS BIGINT) FROM sold GROUP BY month
UNION ALL SELECT 'type', NULL, product_type, CAST(sum(units_sold) AS BIGINT), sum(revenue), CAST(sum(promoted) AS BIGINT) FROM sold GROUP BY product_type
UNION ALL SELECT 'total', NULL, NULL, CAST(sum(units_sold) AS BIGINT), sum(revenue), CAST(sum(promoted) AS BIGINT) FROM sold HAVING count(*) > 0
