-- Distinct inventory readings per warehouse and SKU.
SELECT DISTINCT warehouse_id, sku_id, stock_available, on_hand_qty, in_transit_qty, reorder_point, safety_stock
FROM aug_feed
