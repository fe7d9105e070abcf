-- Candidate rows breaking a primary key or pointing to a missing parent candidate.
WITH
-- include: _load_candidates
-- include: _key_violation_rows
