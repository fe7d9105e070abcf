"""A set of 64-bit hashes as a bit map of fixed size, for skipping rows that a later join would drop.

The map's size is a parameter and does not grow with the data, so it can be
sent to every task. It may let through values that are not in the set, and never
misses one that is; an exact join always follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 4 MiB, at most 524,288 rows on the driver.
BITS = 1 << 25


def bit_map(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The map of all non-NULL values of a bigint column, as 64-bit words."""
    place = F.pmod(F.col(column), F.lit(bits))
    rows = (hashes.where(F.col(column).isNotNull())
            .groupBy(F.shiftright(place, 6).alias("word"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(`{column}`, {bits}L) & 63 AS INT)))").alias("set")).toArrow())
    words = np.zeros(bits // 64, np.uint64)
    words[rows.column("word").to_numpy()] = rows.column("set").to_numpy().view(np.uint64)
    return words


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each signed 64-bit hash may be in the set."""
    place = np.mod(hashes.astype(np.int64), np.int64(len(words) * 64))
    return (words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
