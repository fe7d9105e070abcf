-- Last feed row and row count per PO (NULL is one PO).
SELECT po_id, max(feed_row) AS feed_row, count(*) AS rows FROM aug_feed GROUP BY po_id
