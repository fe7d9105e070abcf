-- Distinct vendor attribute tuples with the placeholder quality score.
SELECT vendor_id, supplier_name, defect_rate, lead_time_days, CAST(4.5 AS DOUBLE) AS quality_score
FROM (SELECT DISTINCT vendor_id, supplier_name, defect_rate, lead_time_days FROM aug_feed)
