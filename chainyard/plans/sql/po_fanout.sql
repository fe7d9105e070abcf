-- PO feed rows matched by two or more distinct (po_id, inspection result, cost) triples.
WITH m AS (
  SELECT po_id, count(*) AS matches
  FROM (SELECT DISTINCT po_id, inspection_results, manufacturing_costs FROM aug_feed) GROUP BY po_id
)
SELECT p.feed_row, p.po_id, m.matches
FROM po_feed p JOIN m ON p.po_id IS NOT DISTINCT FROM m.po_id WHERE m.matches >= 2
