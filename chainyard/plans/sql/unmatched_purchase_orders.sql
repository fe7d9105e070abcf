-- po_id values present in only one feed, NULL matching NULL.
WITH a AS (SELECT po_id, count(*) AS n FROM aug_feed GROUP BY po_id),
     p AS (SELECT po_id, count(*) AS n FROM po_feed GROUP BY po_id)
SELECT p.po_id, 'po_feed_only' AS side, p.n AS rows FROM p
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.po_id IS NOT DISTINCT FROM p.po_id)
UNION ALL
SELECT a.po_id, 'aug_feed_only', a.n FROM a
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.po_id IS NOT DISTINCT FROM a.po_id)
