-- Distinct (warehouse_id, location) pairs of the augmented feed, NULLs kept.
SELECT DISTINCT warehouse_id, location FROM aug_feed
