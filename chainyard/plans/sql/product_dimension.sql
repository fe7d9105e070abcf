-- Distinct products sorted by sku_id, product_type (code point order, NULLs last).
SELECT DISTINCT sku_id, product_type FROM aug_feed
ORDER BY sku_id COLLATE "C" NULLS LAST, product_type COLLATE "C" NULLS LAST
