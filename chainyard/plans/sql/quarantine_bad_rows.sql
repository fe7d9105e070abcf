-- Extract rows a quarantining load sets aside, with their reasons: 'duplicate' after the first row of a
-- key, 'orphan' for a kept shipment whose order is not a loaded PO, else every rule the row breaks,
-- foreign keys judged against the parents' loaded rows.
WITH
-- include: _quarantine_ctes
-- include: _quarantine_rows
