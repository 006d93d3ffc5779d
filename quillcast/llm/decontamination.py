"""Find training documents that hold passages of a benchmark, edited copies included.

The word trigrams of the benchmark items seed the search.  All of them count, however common, so
whether an edited copy is found does not depend on which other copies the corpus holds.
Where two seeds of an item lie in a document about as far apart as in the item, the item is
aligned with that stretch by the Smith-Waterman recurrence over words.  One seed is enough for
items of less than eight words, as half of such an item may hold no second one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.llm.bitmap import in_bitmap, key_bitmap
from quillcast.llm.shingles import mix, text_buffer, word_hashes
from quillcast.session import ship_package
from quillcast.sources.sinks import materialize

GRAM = 3
SHORT = 8
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


def _grams(batches: Iterator[pa.RecordBatch], bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``(id, key, at, n_words)`` for word trigrams of ``(id, text)``, or those in ``bits``.

    A text of one or two words has its whole sequence as its one gram.
    """
    for batch in batches:
        words, bounds = word_hashes(*text_buffer(batch.column(1)))
        padded = np.r_[words, np.zeros(GRAM - 1, np.uint64)]
        grams = np.zeros(len(words), np.uint64)
        for k in range(GRAM):
            grams = (grams + padded[k:k + len(words)]) * np.uint64(0x9E3779B97F4A7C15)
        grams = mix(grams).view(np.int64)
        row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        at = np.arange(len(words)) - bounds[row]
        size = np.diff(bounds)[row]
        keep = at + GRAM <= np.maximum(size, GRAM)
        if bits is not None:
            keep &= in_bitmap(grams, bits)
        keep = np.flatnonzero(keep)
        for lo in range(0, len(keep), 1 << 17):
            k = keep[lo:lo + (1 << 17)]
            yield pa.record_batch([batch.column(0).take(pa.array(row[k])), pa.array(grams[k]), pa.array(at[k]),
                                   pa.array(size[k])], ["id", "key", "at", "n_words"])


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Score of the best local alignment of two word sequences and the text position where it ends.

    A gap of k words costs k times ``GAP``: the best way into a cell from its left is a
    running maximum, so each item word takes a few array operations.
    """
    slope = -GAP * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1)
    best, end = 0.0, 0
    for word in item:
        step = np.maximum(row + GAP, 0.0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score rows ``(id, item_id, text, item, spans, key)``, aligning the item with each span of the text."""
    for batch in batches:
        texts, text_at = word_hashes(*text_buffer(batch.column(2)))
        items, item_at = word_hashes(*text_buffer(batch.column(3)))
        scores, begins, ends = [], [], []
        for i, spans in enumerate(batch.column(4).to_pylist()):
            words, item = texts[text_at[i]:text_at[i + 1]], items[item_at[i]:item_at[i + 1]]
            best = (0.0, 0, 0)
            for lo, hi in spans:
                lo, hi = max(0, lo), min(len(words), hi)
                score, end = align(item, words[lo:hi])
                if score > best[0]:
                    _, back = align(item[::-1], words[lo:lo + end][::-1])
                    best = (score, lo + end - back, lo + end)
            scores.append(best[0] / (MATCH * max(1, len(item))))
            begins.append(best[1])
            ends.append(best[2])
        yield pa.record_batch([*batch.columns[:2], pa.array(scores, pa.float64()), pa.array(begins, pa.int64()),
                               pa.array(ends, pa.int64()), batch.column(5)],
                              ["id", "item_id", "score", "first_word", "end_word", "key"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
               min_score: float = 0.5) -> DataFrame:
    """Passages of ``benchmark(item_id, text)`` in ``docs``.

    One row per document and item whose alignment reaches ``min_score``: ``id_col``, ``item_id``,
    ``score`` (alignment score over the item's number of words, at most 1), ``first_word`` and
    ``end_word`` (the passage's words ``[first, end)`` in the document, from 0) and ``key`` (a
    hash of the document's id and text).  Null, empty and blank texts on either side match
    nothing.  Repeated rows are one document, rows with one id but other texts are several;
    null ids are returned as null.  Both texts are read whole; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    text = docs.select(document_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    items = (benchmark.select("item_id", F.lower("text").alias("text")).where("text is not null").distinct()
             .withColumn("item", F.xxhash64("item_id", "text")))
    grams = materialize(items.select("item", "text").mapInArrow(
        lambda b: _grams(b, None), "id long, key long, at long, n_words long"), spark, "item-grams")
    bits = key_bitmap(grams)
    found = materialize(text.select("key", "text").mapInArrow(
        lambda b: _grams(b, bits), "id long, key long, at long, n_words long").select("id", "key", "at"), spark, "grams")

    known = grams.join(found.select("key").distinct(), "key")
    seeds = known.select(F.col("id").alias("item"), "n_words", "key", F.col("at").alias("item_at"))
    seeds = seeds.withColumn("needed", F.when(F.col("n_words") < SHORT, 1).otherwise(
        F.least(F.lit(2), F.count("*").over(Window.partitionBy("item")))))

    half = F.greatest(F.lit(8), F.expr("n_words div 2"))
    hits = (found.join(seeds, "key").withColumn("half", half)
            .withColumn("cell", F.floor((F.col("at") - F.col("item_at")) / F.col("half")))
            .withColumn("cell", F.explode(F.array("cell", F.col("cell") - 1))))
    near = (hits.groupBy("id", "item", "cell").agg(
        F.min("item_at").alias("first"), F.max("item_at").alias("last"), F.max("needed").alias("needed"),
        F.max("half").alias("half"), F.max("n_words").alias("n_words"))
        .where("needed = 1 or first < last"))
    span = F.array((F.col("cell") - 1) * F.col("half"), (F.col("cell") + 3) * F.col("half") + F.col("n_words"))
    spans = materialize(near.groupBy("id", "item").agg(F.collect_set(span).alias("spans"))
                        .withColumnRenamed("id", "key"), spark, "spans")

    wanted = key_bitmap(spans.select("key").distinct())
    candidates = text.mapInArrow(lambda b: _only(b, wanted), f"key long, id {id_type}, text string")
    aligned = (candidates.dropDuplicates(["key"]).join(spans, "key")
               .join(items.select("item", "item_id", F.col("text").alias("item_text")), "item"))
    scored = aligned.select("id", "item_id", "text", "item_text", "spans", "key").mapInArrow(
        _align, f"id {id_type}, item_id {item_type}, score double, first_word long, end_word long, key long")
    return scored.where(F.col("score") >= min_score).withColumnRenamed("id", id_col)


def document_key(id_col: str, text_col: str) -> Column:
    """The hash that ``find_leaks`` names a document by."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _only(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(in_bitmap(batch.column(0).to_numpy(), bits)))
