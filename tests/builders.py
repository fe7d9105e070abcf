"""Small hand-built feeds for tests; every value here is made up for the test."""

from __future__ import annotations

import datetime as dt

from chainyard.sources.feeds import AUG_FEED_SCHEMA, PO_FEED_SCHEMA


def _rows(schema, rows: list[dict]):
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return [tuple(r.get(n) for n in names) for r in rows]


def aug(spark, rows: list[dict]):
    """An augmented feed; feed_row defaults to 100 * position."""
    filled = [{"feed_row": 100 * (i + 1), **r} for i, r in enumerate(rows)]
    return spark.createDataFrame(_rows(AUG_FEED_SCHEMA, filled), AUG_FEED_SCHEMA)


def pos(spark, rows: list[dict]):
    """A PO feed; feed_row defaults to 10 * position."""
    filled = [{"feed_row": 10 * (i + 1), **r} for i, r in enumerate(rows)]
    return spark.createDataFrame(_rows(PO_FEED_SCHEMA, filled), PO_FEED_SCHEMA)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
