-- Rows written per extract.
WITH
-- include: _extract_counts
SELECT extract, n AS rows_written FROM extract_counts
