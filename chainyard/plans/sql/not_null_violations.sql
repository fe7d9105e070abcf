-- Candidate rows with NULL in a required column, one row per (row, column).
WITH
-- include: _load_candidates
-- include: _not_null_violation_rows
