-- Distinct demand readings with day, ISO week, month and promotion flag.
SELECT date, sku_id, price, discount_percent, competitor_price, web_traffic, units_sold,
       CAST(day(date) AS INTEGER) AS day, CAST(week(date) AS INTEGER) AS iso_week,
       CAST(month(date) AS INTEGER) AS month,
       CASE WHEN discount_percent > 0 THEN 1 ELSE 0 END AS promotions
FROM (SELECT DISTINCT date, sku_id, price, discount_percent, competitor_price, web_traffic, units_sold FROM aug_feed)
