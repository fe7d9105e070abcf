-- Promised lead time in whole days for every PO feed row.
SELECT feed_row, po_id, CAST(promised_delivery_date - po_date AS BIGINT) AS lead_days FROM po_feed
