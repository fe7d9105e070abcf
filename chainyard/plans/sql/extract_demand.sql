-- Distinct daily demand readings per SKU.
SELECT DISTINCT date, sku_id, price, discount_percent, competitor_price, web_traffic, units_sold FROM aug_feed
