-- Candidate rows breaking a value rule (NULL operands pass), one row per (row, rule).
WITH
-- include: _load_candidates
-- include: _check_violation_rows
