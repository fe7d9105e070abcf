"""Order-aware dedup equals a plain walk over the rows in feed order, on random rows with NULL keys."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainyard.operators.dedup import duplicate_rows, keep_first, keep_last, split_first

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 3))), min_size=0, max_size=30)


def _frame(spark, rows):
    numbered = [(k, v, 10 * i + 7, 0) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(numbered, "k string, v int, _ord bigint, _sub bigint")


def _walk(rows):
    first, last = {}, {}
    for i, (k, v) in enumerate(rows):
        first.setdefault(k, (k, v, 10 * i + 7))
        last[k] = (k, v, 10 * i + 7)
    return first, last


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_first_last_and_duplicates(spark, rows):
    df = _frame(spark, rows)
    first, last = _walk(rows)
    got_first = sorted((r["k"] or "", r["v"], r["_ord"]) for r in keep_first(df, ["k"]).collect())
    assert got_first == sorted((k or "", v, o) for k, v, o in first.values())
    got_last = sorted((r["k"] or "", r["v"], r["_ord"]) for r in keep_last(df, ["k"]).collect())
    assert got_last == sorted((k or "", v, o) for k, v, o in last.values())
    marks = {r["_ord"]: r["_first"] for r in split_first(df, ["k"]).collect()}
    assert marks == {10 * i + 7: first[k][2] == 10 * i + 7 for i, (k, _) in enumerate(rows)}
    dups = sorted(r["_ord"] for r in duplicate_rows(df, ["k"]).collect())
    assert dups == sorted(o for o, is_first in marks.items() if not is_first)
    seen, whole = set(), []
    for i, row in enumerate(rows):
        if row in seen:
            whole.append(10 * i + 7)
        seen.add(row)
    assert sorted(r["_ord"] for r in duplicate_rows(df).collect()) == whole
