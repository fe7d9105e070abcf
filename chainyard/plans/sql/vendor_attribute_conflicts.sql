-- Variation of vendor attributes across the feed.
WITH t AS (
  SELECT vendor_id, supplier_name, defect_rate, lead_time_days, count(*) AS n
  FROM aug_feed WHERE vendor_id IS NOT NULL GROUP BY ALL
)
SELECT vendor_id, sum(n)::BIGINT AS rows,
       list_sort(list(DISTINCT supplier_name) FILTER (WHERE supplier_name IS NOT NULL)) AS names,
       min(defect_rate) AS defect_rate_min, max(defect_rate) AS defect_rate_max,
       count(DISTINCT lead_time_days) AS lead_times, count(*) AS tuples
FROM t GROUP BY vendor_id
