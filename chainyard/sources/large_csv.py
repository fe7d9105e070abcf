"""CSV files that many tasks read at once, quoted line breaks included.

A line break inside quotes does not end a record, so a task that starts in the
middle of a file can't tell from its own bytes where a record begins. It can from
the number of quotes before them: where that is even, no quote is open. So the
quotes of every block are counted first, and the running sum tells each block
whether it starts inside quotes. Then every task glues the lines of its own
records, a batch at a time. A record that crosses the end of a batch comes in
fragments, at most two per batch, which are joined at the end.

Python only joins lines; Spark's own parser splits the records into fields.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainyard.sources.csv import NULL_TOKENS, PARSER_OPTIONS, header_of, typed_columns


def _glue(lines: pa.Array, starts: np.ndarray) -> pa.Array:
    """Lines joined into records that begin where ``starts`` says; the first line begins one."""
    if starts.all():
        return lines
    offsets = pa.array(np.append(np.flatnonzero(starts), len(lines)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")


def split_lines(lines: pa.Array, quoted: bool) -> tuple[pa.Array, pa.Array, pa.Array, bool]:
    """Lines that end an earlier record, whole records, lines that begin an unfinished one, and whether it is inside quotes."""
    quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + quoted
    starts = np.concatenate([[not quoted], quotes[:-1] % 2 == 0])
    quoted = bool(quotes[-1] % 2)
    begun = np.flatnonzero(starts)
    first = int(begun[0]) if len(begun) else len(lines)
    last = int(begun[-1]) if len(begun) and quoted else len(lines)
    return lines.slice(0, first), _glue(lines.slice(first, last - first), starts[first:last]), lines.slice(last), quoted


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path`` as one text, each file's header left out: ``record``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    counted = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select(
        "file", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("quoted"))
    # One entry per block of the file system, a millionth of the data.
    blocks = spark.sparkContext.broadcast({(r["file"], r["block"]): r["quoted"] for r in counted.collect()})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, part, quoted = None, 0, False
        for batch in batches:
            files, at = batch.column("file").dictionary_encode().indices.to_numpy(), batch.column("block").to_numpy()
            cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(at) != 0)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                here = batch.column("file")[begin].as_py(), int(at[begin])
                if here != place:
                    if here not in blocks.value:
                        raise RuntimeError("the file was cut differently than when its quotes were counted; read it again")
                    place, part, quoted = here, 0, blocks.value[here]
                head, whole, tail, quoted = split_lines(batch.column("value").slice(begin, end - begin), quoted)
                number = part
                if here[1] == part == 0:  # the file's first record is its header
                    whole, number = whole.slice(1), 0 if len(whole) else -1
                texts = [pa.array(["\n".join(x.to_pylist())]) for x in (head, tail) if len(x)]
                opens = [flag for x, flag in ((head, False), (tail, True)) if len(x)]
                nulls, n = len(whole), len(opens)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([whole, *texts]), pa.array([None] * nulls + [here[0]] * n, pa.string()),
                     pa.array([None] * nulls + [here[1]] * n, pa.int64()), pa.array([None] * nulls + [number] * n, pa.int32()),
                     pa.array([None] * nulls + opens, pa.bool_())], names=["record", "file", "block", "part", "opens"])
                part += 1

    found = lines.mapInArrow(records, "record string, file string, block bigint, part int, opens boolean")
    # A fragment that begins a record is followed by those up to the next one that begins another.
    record = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("file").orderBy("block", "part", "opens"))
    crossing = (found.where("file IS NOT NULL").withColumn("number", record).groupBy("file", "number")
                .agg(F.array_sort(F.collect_list(F.struct("block", "part", "opens", "record"))).alias("fragments"))
                .where("fragments[0].part >= 0")
                .select(F.array_join(F.transform("fragments", lambda x: x["record"]), "\n").alias("record")))
    return found.where("file IS NULL").select("record").unionByName(crossing)


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """``read_csv`` for files too large for one task each: the same rows, read in several parts at once.

    Records end with a line feed, with or without a carriage return before it.
    Blank lines between records are skipped. Rows come in no order.
    """
    fields = ", ".join(f"`{name}` string" for name in header_of(spark, path))
    record = F.regexp_replace("record", r"\r\z", "")
    parsed = csv_records(spark, path).select(record.alias("record")).where(F.col("record") != "").select(
        F.from_csv("record", fields, {**PARSER_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}).alias("row"))
    return typed_columns(parsed.select("row.*"), schema, null_tokens, path)
