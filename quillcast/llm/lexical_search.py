"""Ranked search of a query set over all documents, term at a time with limited accumulators.

Every task holds the inverted lists of one batch of documents at a time and reads each query's
terms from the rarest on.  A document gets an accumulator when a term of the query is first found in it.  Once the
terms still to come can't lift a new document to the query's current k-th score, no further
accumulators are made; those at hand are completed exactly.  The k best documents of all
tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.session import ship_package
from quillcast.sources.sinks import materialize

#: Letters, digits and all characters beyond ASCII make up terms; A-Z count as a-z.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SLICE_BYTES = 1 << 20
QUERY_CHARS = 1 << 24
NO_ID = 2**63 - 1


def term_counts(text: str | None) -> Counter:
    """How often each term stands in ``text``; long texts are read in slices."""
    data, counts, at = (text or "").encode().translate(FOLD), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + SLICE_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


def _postings(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, terms, times = [], [], []
        for text in batch.column("text"):
            counts = term_counts(text.as_py())
            found = counts.keys() & numbers.keys()
            sizes.append(counts.total())
            terms.append([numbers[t] for t in found])
            times.append([counts[t] for t in found])
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                               pa.array(times, pa.list_(pa.int64()))], ["doc_id", "size", "terms", "times"])


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, equal ones by ascending id."""
    return np.lexsort((ids, -scores))[:k]


def search_batch(query: np.ndarray, starts: np.ndarray, rows: np.ndarray, gains: np.ndarray, tops: np.ndarray,
                 sums: np.ndarray, k: int, floor: int) -> np.ndarray:
    """Rows of one batch that may be among the query's ``k`` best; ``sums`` then holds their exact scores.

    ``query`` lists terms, rarest first.  Term ``t`` adds ``gains`` to ``rows`` in the range from ``starts[t]`` to
    ``starts[t + 1]``, ``tops[t]`` at most.  ``floor`` is a score that ``k`` documents are known to reach.
    ``sums`` must be zero and is left so outside the returned rows.
    """
    query = query[starts[query + 1] > starts[query]]
    left = np.cumsum(tops[query][::-1])[::-1]
    held = np.zeros(0, dtype=np.int64)
    done = 0
    for term, rest in zip(query, left, strict=True):
        if rest < floor:
            break  # a document without an accumulator can't get that far any more
        own = slice(starts[term], starts[term + 1])
        held = np.concatenate([held, rows[own][sums[rows[own]] == 0]])
        sums[rows[own]] += gains[own]
        done += 1
        if len(held) >= k:
            floor = max(floor, int(np.partition(sums[held], -k)[-k]))
    for term, rest in zip(query[done:], left[done:], strict=True):
        weak = sums[held] + rest < floor
        sums[held[weak]] = 0
        held = held[~weak]
        own = rows[starts[term]:starts[term + 1]]
        at = np.minimum(np.searchsorted(own, held), len(own) - 1)
        hit = own[at] == held
        sums[held[hit]] += gains[starts[term] + at[hit]]
    weak = sums[held] < max(floor, 1)
    sums[held[weak]] = 0
    return held[~weak]


def _search(batches: Iterator[pa.RecordBatch], queries: list[tuple[int | None, np.ndarray]], weights: np.ndarray,
            documents: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    nothing = np.zeros(0, dtype=np.int64)
    best = [(nothing, nothing)] * len(queries)
    for batch in batches:
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        sizes = batch.column("size").to_numpy(zero_copy_only=False)
        terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy(zero_copy_only=False))
        terms = terms.flatten().to_numpy(zero_copy_only=False)
        length = 10 + 90 * sizes * documents // max(words, 1)
        gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[rows]))
        order = np.argsort(terms, kind="stable")
        order = order[gains[order] > 0]
        terms, rows, gains = terms[order], rows[order], gains[order]
        starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        tops = np.zeros(len(weights), dtype=np.int64)
        np.maximum.at(tops, terms, gains)
        sums = np.zeros(len(ids), dtype=np.int64)
        for i, (_, query) in enumerate(queries):
            scores, docs = best[i]
            found = search_batch(query, starts, rows, gains, tops, sums, k, int(scores[-1]) if len(scores) == k else 0)
            if len(found):
                scores, docs = np.concatenate([scores, sums[found]]), np.concatenate([docs, ids[found]])
                keep = best_of(scores, docs, k)
                best[i] = scores[keep], docs[keep]
                sums[found] = 0
    sizes = [len(scores) for scores, _ in best]
    if sum(sizes):
        items = [item for (item, _), n in zip(queries, sizes, strict=True) for _ in range(n)]
        docs = np.concatenate([d for _, d in best])
        yield pa.record_batch([pa.array(items, pa.int64()), pa.array(docs, pa.int64(), mask=docs == NO_ID),
                               pa.array(np.concatenate([s for s, _ in best]), pa.int64())], ["item_id", "doc_id", "score"])


def _search_block(documents: DataFrame, items: list[tuple[int | None, str]], k: int) -> DataFrame:
    spark = documents.sparkSession
    asked: dict[int | None, set[bytes]] = {}
    for item, text in items:
        asked.setdefault(item, set()).update(term_counts(text))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    postings = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda b: _postings(b, numbers), "doc_id long, size long, terms array<int>, times array<long>")
    postings = materialize(postings, spark, "postings")
    total = postings.agg(F.expr("count_if(size > 0)"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(numbers), dtype=np.int64)
    for term, count in postings.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holding[term] = count
    weights = np.array([term_weight(total[0], int(n)) for n in holding], dtype=np.int64)
    queries = [(item, np.array(sorted((numbers[t] for t in terms), key=lambda t: (holding[t], t)), dtype=np.int64))
               for item, terms in asked.items() if terms]
    return postings.mapInArrow(lambda b: _search(b, queries, weights, total[0], total[1], k),
                               "item_id long, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id, rank, doc_id, score``.

    A term that ``d`` of all ``N`` documents with terms hold weighs ``floor(1000 ln((2N + 2) / (2d + 1)))``.  It adds its
    weight times ``10^9 t div (1000 t + 8 m)`` to a document with ``t`` occurrences, where ``m`` is ten plus ninety times
    the document's length over the mean length.  Each term of an item counts once.

    * Null and empty texts have no terms: such items return no rows, such documents are never found.
    * Equal scores rank by ascending ``doc_id``, a null id last.  Repeated document rows are documents of their own.
    * Rows with the same ``item_id`` (null included) are one item with the terms of all its rows.
    * Only ``doc_id``, ``item_id`` and ``text`` are read, so other columns may have any name.

    Items are sent to the tasks in blocks of about 16 million characters, one search each, so any number of them will do.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _search_block(documents, [tuple(r) for r in own], k)
        found = part if found is None else found.unionByName(part)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    for keys in (["item_id", "part"], ["item_id"]):  # in two steps, so that no task ranks the finds of all tasks
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
