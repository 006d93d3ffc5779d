"""Delete later copies of runs of lines that repeat within or across documents.

The corpus is one long sequence of lines.  Prefix doubling ranks its suffixes: a line's rank comes
from sorting the lines, and the rank of the first 2n lines of a suffix from sorting the pairs of
ranks of its two halves.  Equal ranks are an interval of the suffix array whose members share
that many lines.  A run of any length is named by the ranks of the two power-of-two blocks that
cover it, so one aggregate per step finds where it first stands, however often it repeats.

From each line on, the shortest run with enough words is looked up, forwards and backwards.  Together
these runs cover every repeated run of that many words, and no other line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.session import ship_package
from quillcast.sources.sinks import materialize

_LINES = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("line", pa.int64()), ("ahead", pa.int64()), ("back", pa.int64())])


def run_lengths(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Per line the number of lines of the shortest run from it on, and up to it, with ``least`` words (else 0)."""
    after = np.cumsum(words)
    before = after - words
    at = np.arange(len(words))
    end = np.searchsorted(after, before + least)
    start = np.searchsorted(before, after - least, "right") - 1
    return np.where(end < len(words), end - at + 1, 0), np.where((after >= least) & (start >= 0), at - start + 1, 0)


def _lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if text:
                lines = [line.strip() for line in text.split("\n")]
                names = np.frombuffer(b"".join(hashlib.blake2b(x.encode("utf-8", "replace"), digest_size=8).digest() for x in lines), "<i8")
                ahead, back = run_lengths(np.array([len(x.split()) for x in lines]), least)
                yield pa.record_batch([pa.array(np.full(len(lines), doc)), pa.array(np.arange(len(lines))), pa.array(names),
                                       pa.array(ahead), pa.array(back)], schema=_LINES)


def _ranked(pairs: DataFrame, step: str) -> DataFrame:
    """Replace equal pairs ``(x, y)`` by one rank in their order; pairs that occur once are dropped."""
    spark = pairs.sparkSession
    pairs = materialize(pairs, spark, f"pairs-{step}")
    ranks = (pairs.groupBy("x", "y").agg(F.count("*").alias("times")).where("times > 1").orderBy("x", "y")
             .select("x", "y", F.monotonically_increasing_id().alias("rank")))
    ranks = materialize(ranks, spark, f"ranks-{step}")
    return materialize(pairs.join(ranks, ["x", "y"]).select("doc", "n", "rank"), spark, f"suffixes-{step}")


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the line ranges of the second column out of the texts of the first."""
    for batch in batches:
        texts, totals, gone = [], [], []
        for text, ranges in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            lines = text.split("\n") if text is not None else []
            keep = np.ones(len(lines), dtype=bool)
            for a, b in ranges or ():
                keep[a:b] = False
            texts.append(None if text is None else "\n".join(x for x, k in zip(lines, keep, strict=True) if k))
            totals.append(len(lines))
            gone.append(len(lines) - int(keep.sum()))
        yield pa.record_batch([*batch.columns[2:], pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                              [*batch.schema.names[2:], "_kept", "n_lines", "n_removed"])


def drop_repeated_runs(docs: DataFrame, text_col: str = "text", *, min_words: int = 50) -> DataFrame:
    """Cut from ``text_col`` every run of lines of at least ``min_words`` words that stands earlier in the corpus.

    All rows and columns stay; ``n_lines`` and ``n_removed`` are added (or replaced).  Lines are compared
    without outer white space; the first copy in table order is kept, so of equal texts one
    stays whole and the others become empty.  Null texts stay null with 0 lines, empty
    ones have one empty line.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = materialize(docs.drop("n_lines", "n_removed").withColumn("_doc", F.monotonically_increasing_id()), spark, "numbered")
    lines = materialize(docs.select("_doc", text_col).mapInArrow(
        lambda b: _lines(b, min_words), "doc long, n long, line long, ahead long, back long"), spark, "lines")
    runs = lines.select("doc", F.explode(F.array(
        F.struct("n", F.col("ahead").alias("size")), F.struct((F.col("n") - F.col("back") + 1).alias("n"), F.col("back").alias("size"))
    )).alias("r")).select("doc", "r.n", "r.size").where("size > 0").distinct()
    longest = runs.agg(F.max("size")).first()[0] or 0

    level, found = 0, None
    suffixes = _ranked(lines.select("doc", "n", F.col("line").alias("x"), F.lit(0).alias("y")), "1")
    while (1 << level) <= longest and suffixes.take(1):
        block = 1 << level
        own = runs.where(f"size >= {block} and size < {2 * block}")
        head = own.join(suffixes.withColumnRenamed("rank", "x"), ["doc", "n"])
        tail = suffixes.select("doc", F.col("n").alias("_n"), F.col("rank").alias("y"))
        named = head.withColumn("_n", F.col("n") + F.col("size") - block).join(tail, ["doc", "_n"]).drop("_n")
        named = materialize(named, spark, f"runs-{block}")
        first = named.groupBy("x", "y", "size").agg(F.min(F.struct("doc", "n")).alias("first"), F.count("*").alias("times")).where("times > 1")
        later = named.join(first, ["x", "y", "size"]).where(F.struct("doc", "n") > F.col("first")).select("doc", "n", "size")
        found = later if found is None else found.union(later)
        shift = Window.partitionBy("doc").orderBy("n").rangeBetween(block, block)
        suffixes = _ranked(suffixes.select("doc", "n", F.col("rank").alias("x"), F.first("rank").over(shift).alias("y"))
                           .where("y is not null"), str(2 * block))
        level += 1
    cuts = (found if found is not None else runs.limit(0)).groupBy("doc").agg(
        F.collect_set(F.array("n", F.col("n") + F.col("size"))).alias("_cuts"))
    others = [c for c in docs.columns if c not in ("_doc", text_col)]
    kept = docs.join(cuts.withColumnRenamed("doc", "_doc"), "_doc", "left").select(text_col, "_cuts", *others)
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in others)
    return (kept.mapInArrow(_drop_lines, f"{schema}_kept string, n_lines long, n_removed long")
            .withColumnRenamed("_kept", text_col))
