-- Units sold per SKU and ISO week over the first reading of each (date, sku_id).
WITH readings AS (
  SELECT date, sku_id, price, discount_percent, competitor_price, web_traffic, units_sold, min(feed_row) AS ord
  FROM aug_feed GROUP BY ALL
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, sku_id ORDER BY ord) AS rn FROM readings)
  WHERE rn = 1 AND date IS NOT NULL AND sku_id IS NOT NULL
)
SELECT sku_id, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
       CAST(sum(units_sold) AS BIGINT) AS units_sold, count(*) AS days,
       count(*) FILTER (WHERE discount_percent > 0) AS promo_days
FROM kept GROUP BY ALL
