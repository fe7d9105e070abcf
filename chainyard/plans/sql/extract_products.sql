-- Distinct (sku_id, product_type) pairs of the augmented feed, NULL equal to NULL.
SELECT DISTINCT sku_id, product_type FROM aug_feed
