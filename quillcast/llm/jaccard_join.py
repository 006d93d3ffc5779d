"""Exact Jaccard self-join of documents in metric space.

The Jaccard distance of shingle sets is a metric, and so is the size of the
symmetric difference of two sets within any slice of the shingle universe.  A
link at similarity ``t`` bounds that size, so two linked sets agree wholly in
at least one slice if the universe has more slices than the bound.  That gives
the join its steps:

1. *Regions.*  Documents whose sets agree in a slice form a region.  Size bands
   choose the number of slices; documents near a band's lower edge are also
   entered in the band below, where smaller partners look for them.
2. *Pivots.*  Each region's first members are its pivots.  A document is first
   compared with the nearest pivot (that of most of its regions), which settles
   nearly all groups of copies with one comparison a document.
3. *Windows.*  Every set carries its distances to the empty set within 128
   slices.  By the triangle inequality the differences of two such vectors bound
   the distance of the sets from below; pairs beyond the bound are never read.
4. *Recursion.*  In regions whose members are still in several components, each
   member outside the largest one is first compared with the member that seems
   nearest, which joins most of them.  What stays apart is then taken up with
   all pivots, so no link is lost and no group of copies is expanded into pairs.

Sets are compared by 64-bit hashes of their shingles, each whole set (and thus
each group of equal sets) standing under one 64-bit fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.llm.bitmap import in_bitmap, key_bitmap
from quillcast.llm.components import connected_components
from quillcast.llm.shingles import fingerprint, mix, shingle_sets
from quillcast.session import ship_package
from quillcast.sources.sinks import materialize

CELLS = 128
BAND_GROWTH = 1.5
PIVOTS_AT_ONCE = 1 << 16
OTHERS = 32
REGION_ROWS = 1 << 16


@lru_cache(maxsize=1 << 16)
def most_different(size: int, other: int, t: Fraction) -> int:
    """The largest symmetric difference that two linked sets of these sizes can have."""
    return int((1 - t) * (size + other) / (1 + t))


@lru_cache(maxsize=1 << 16)
def band_of(size: int) -> int:
    """The size band of a set: band b holds sizes from ceil(1.5**b) on."""
    b = int(np.log(size) / np.log(BAND_GROWTH)) + 1
    while b and int(np.ceil(BAND_GROWTH ** b)) > size:
        b -= 1
    return b


def region_keys(shingles: np.ndarray, t: Fraction) -> np.ndarray:
    """Keys of the regions a set belongs to; linked sets share at least one.

    Within a band the slices are taken in a fixed order, and only those in which
    the set has at least two shingles count, until one more than the bound is
    found: two linked sets can't differ in all of them.  A set that runs out of
    slices is entered again among finer ones, where single shingles count too.
    """
    n, keys = len(shingles), []
    own, least = band_of(n), band_of(-(-n * t.numerator // t.denominator))
    high = shingles >> np.uint64(32)
    mixed = mix(shingles)
    for band in range(least, own + 1):
        top = max(1, int(np.ceil(BAND_GROWTH ** (band + 1))) - 1)
        bound = most_different(n, n * t.denominator // t.numerator if band == own else top, t)
        slices = int(1.1 * most_different(top, top * t.denominator // t.numerator, t)) + 1
        needed, level = 2, 0
        while True:
            part = (high * np.uint64(slices)) >> np.uint64(32) if slices < 2**31 else shingles
            begins = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            counts = np.diff(np.r_[begins, n])
            chosen = np.flatnonzero(counts >= needed)[:bound + 1]
            sums = np.add.reduceat(mixed, begins)[chosen]
            seed = np.uint64((band * 64 + level + 1) * 0x9E3779B97F4A7C15 % 2**64)
            keys.append(mix(sums + mix(part[begins[chosen]] + seed)))
            if len(chosen) > bound:
                break
            needed, level, slices = 1, level + 1, slices * 4
    return np.concatenate(keys).view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per document: set size, fingerprint, and shingle counts in 128 slices (its pivot distances)."""
    for batch in batches:
        sizes, nodes, cells = [], [], []
        for s in shingle_sets(batch.column(1), size):
            sizes.append(len(s))
            nodes.append(fingerprint(s) if len(s) else None)
            cells.append(np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=CELLS).astype("<i4").tobytes())
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                               pa.array(cells, pa.binary())], ["id", "n_shingles", "node", "cells"])


def _regions(batches: Iterator[pa.RecordBatch], size: int, t: Fraction) -> Iterator[pa.RecordBatch]:
    """``(region, node)`` rows; equal sets that one task reads are entered once."""
    seen: set[int] = set()
    for batch in batches:
        keys, nodes, held = [], [], 0
        for s in shingle_sets(batch.column(0), size):
            if len(s) and (node := fingerprint(s)) not in seen:
                seen.add(node)
                keys.append(region_keys(s, t))
                nodes.append(np.full(len(keys[-1]), node))
                held += len(keys[-1])
            if held >= REGION_ROWS:
                yield _region_rows(keys, nodes)
                keys, nodes, held = [], [], 0
        if held:
            yield _region_rows(keys, nodes)


def _region_rows(keys: list[np.ndarray], nodes: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], ["region", "node"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by region and node: those of regions with several nodes, with the first as pivot.

    Reads the rows as a stream, so a region may be of any size.
    """
    region = pivot = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        k, v = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        new = np.r_[region is None or k[0] != region, k[1:] != k[:-1]]
        fresh = new | np.r_[last is None or v[0] != last, v[1:] != v[:-1]]
        heads = np.maximum.accumulate(np.where(new, np.arange(len(k)), -1))
        pivots = np.where(heads >= 0, v[heads], np.int64(pivot if pivot is not None else 0))
        keep = fresh & ~new
        region, pivot, last = k[-1], pivots[-1], v[-1]
        yield pa.record_batch([pa.array(k[keep]), pa.array(v[keep]), pa.array(pivots[keep])], ["region", "node", "pivot"])


def _excess(a: np.ndarray, b: np.ndarray, t: float) -> np.ndarray:
    """By how much the least difference that the pivot distances allow is beyond that of linked sets."""
    return np.abs(a - b).sum(axis=-1) - (1 - t) / (1 + t) * (a.sum(axis=-1) + b.sum(axis=-1))


def _too_far(a: np.ndarray, b: np.ndarray, t: float) -> np.ndarray:
    """Whether the pivot distances alone show that sets differ too much to be linked."""
    return _excess(a, b, t) > 1e-6


def _cells(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").reshape(-1, CELLS)


def _regions_of(column: pa.Array) -> np.ndarray:
    """The lists of a column as rows of ``OTHERS`` numbers, filled up with the largest one."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(column), OTHERS), np.iinfo(np.int64).max)
    out[np.arange(OTHERS) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _meet_earlier(others: np.ndarray, own: np.ndarray, region: int) -> np.ndarray:
    """Which members have a region below ``region`` in common with ``own``, where the pair is taken up already."""
    return np.isin(others, own[own < region]).any(axis=1)


def _open_pairs(batches: Iterator[pa.RecordBatch], t: float, start: int, nearest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of a region's members that are in different components and may still be linked.

    Rows ``(region, node, component, cells, others)`` come sorted by region and node; ``others`` are the first of the node's open regions.  Of each region the
    members from number ``start`` on serve as pivots, ``PIVOTS_AT_ONCE`` at most; a row of nulls tells
    that a region has more.  The work grows with the members outside its largest component.
    With ``nearest``, each such member is only paired with the pivot that seems nearest to it.
    """
    region, seen = None, 0
    p_node = p_comp = p_cells = p_others = None
    for batch in batches:
        if not batch.num_rows:
            continue
        k, v, c = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        cells, others = _cells(batch.column(3)), _regions_of(batch.column(4))
        out, more = [np.zeros((0, 2), np.int64)], False
        cuts = np.r_[0, np.flatnonzero(k[1:] != k[:-1]) + 1, len(k)]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if region is None or k[lo] != region:
                region, seen = k[lo], 0
                p_node, p_comp, p_cells, p_others = v[:0], c[:0], cells[:0], others[:0]
            first, last = max(lo, lo + start - seen), min(hi, lo + start + PIVOTS_AT_ONCE - seen)
            if first < last:
                p_node, p_comp = np.r_[p_node, v[first:last]], np.r_[p_comp, c[first:last]]
                p_cells, p_others = np.concatenate([p_cells, cells[first:last]]), np.concatenate([p_others, others[first:last]])
            seen += hi - lo
            more = more or bool(not nearest and seen > start + PIVOTS_AT_ONCE)
            if not len(p_node):
                continue
            names, counts = np.unique(p_comp, return_counts=True)
            largest = names[counts.argmax()]
            if nearest:
                for i in lo + np.flatnonzero(c[lo:hi] != largest):
                    other = np.flatnonzero(p_comp != c[i])
                    excess = _excess(p_cells[other], cells[i], t)
                    if len(other) and excess.min() <= 1e-6:
                        mate = p_node[other[excess.argmin()]]
                        out.append(np.array([[min(mate, v[i]), max(mate, v[i])]]))
                continue
            for i in np.flatnonzero(p_comp != largest):
                other = lo + np.flatnonzero(c[lo:hi] != p_comp[i])
                other = other[~_too_far(cells[other], p_cells[i], t)]
                near = v[other[~_meet_earlier(others[other], p_others[i], k[lo])]]
                out.append(np.stack([np.minimum(near, p_node[i]), np.maximum(near, p_node[i])], axis=1))
            for i in lo + np.flatnonzero(c[lo:hi] != largest):
                other = np.flatnonzero(p_comp == largest)
                other = other[~_too_far(p_cells[other], cells[i], t)]
                near = p_node[other[~_meet_earlier(p_others[other], others[i], k[lo])]]
                out.append(np.stack([np.minimum(near, v[i]), np.maximum(near, v[i])], axis=1))
        pairs = np.unique(np.concatenate(out), axis=0)
        a, b = [*pairs[:, 0].tolist(), *[None] * more], [*pairs[:, 1].tolist(), *[None] * more]
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _texts(batches: Iterator[pa.RecordBatch], size: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(node, text)`` once per task for nodes whose bit is set in ``wanted``."""
    seen: set[int] = set()
    for batch in batches:
        nodes, rows = [], []
        for i, s in enumerate(shingle_sets(batch.column(0), size)):
            if len(s) and (node := fingerprint(s)) not in seen and in_bitmap(np.int64(node), wanted):
                seen.add(node)
                nodes.append(node)
                rows.append(i)
        yield pa.record_batch([pa.array(nodes, pa.int64()), batch.column(0).take(pa.array(rows, pa.int64()))], ["node", "text"])


def _compare(batches: Iterator[pa.RecordBatch], size: int, t: Fraction) -> Iterator[pa.RecordBatch]:
    """Of rows ``(a, b, text_a, text_b)`` the pairs whose shingle sets are linked."""
    for batch in batches:
        linked = []
        for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size), strict=True):
            common = len(x) + len(y) - len(np.union1d(x, y))
            linked.append(t.denominator * common >= t.numerator * (len(x) + len(y) - common))
        yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                       shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose word-shingle sets are similar and return their components.

    One row per row of ``docs``: ``id_col``, ``n_shingles`` (set size), ``component_id``
    (smallest id reachable by links, the document itself included) and ``node`` (the
    set's fingerprint, null without words).  Null, empty and blank texts link with nothing.
    A null id stays null in its row and never names a component unless all ids are null.
    Repeated rows each get their row.  Other columns are neither needed nor returned.
    ``threshold`` must be above 0.5: sets that are less alike can differ in every slice.
    """
    spark, t = docs.sparkSession, Fraction(str(threshold))
    if not Fraction(1, 2) < t <= 1:
        raise ValueError(f"threshold must be above 0.5 and at most 1, not {threshold}")
    ship_package(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    profile = materialize(text.mapInArrow(
        lambda b: _profile(b, shingle), f"id {id_type}, n_shingles long, node long, cells binary"), spark, "profile")
    sets = profile.where("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.first("cells").alias("cells"))
    sets = materialize(sets, spark, "sets")

    keyed = text.select("text").mapInArrow(lambda b: _regions(b, shingle, t), "region long, node long")
    shared = materialize(keyed.repartition("region").sortWithinPartitions("region", "node")
                         .mapInArrow(_shared, "region long, node long, pivot long"), spark, "regions")

    nearest = (shared.groupBy("node", "pivot").count().groupBy("node").agg(F.max_by("pivot", "count").alias("pivot")))
    a, b = (sets.select(F.col("node").alias(x), F.col("cells").alias(f"cells_{x}")) for x in "ab")
    pairs = (nearest.select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct().join(a, "a").join(b, "b")
             .select("a", "b", "cells_a", "cells_b").mapInArrow(lambda x: _within(x, float(t)), "a long, b long"))
    pairs = materialize(pairs, spark, "pairs")
    members = shared.select("region", "node").union(shared.select("region", F.col("pivot").alias("node")).distinct())

    links, tested, start, nearest, more = None, pairs, 0, True, True
    while True:
        if links is None or pairs.take(1):
            wanted = key_bitmap(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
            texts = text.select("text").mapInArrow(
                lambda x, w=wanted: _texts(x, shingle, w), "node long, text string").dropDuplicates(["node"])
            texts = materialize(texts, spark, "texts")
            a, b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
            found = materialize(pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
                                .mapInArrow(lambda x: _compare(x, shingle, t), "a long, b long"), spark, "found")
            if links is None or found.take(1):
                links = connected_components(found if links is None else found.union(
                    links.select(F.col("component").alias("a"), F.col("node").alias("b"))))
        if not more:
            break
        placed = members.join(links, "node", "left").select("region", "node", F.coalesce("component", "node").alias("component"))
        several = placed.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"),
                                               F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("sum")).where("x <> y")
        several = several.groupBy("x", "y", "n", "sum").agg(F.min("region").alias("region"))  # one of those with the same members
        placed = materialize(placed.join(several.select("region"), "region", "left_semi"), spark, "open")
        others = placed.groupBy("node").agg(F.slice(F.sort_array(F.collect_list("region")), 1, OTHERS).alias("others"))
        rows = (placed.join(sets.select("node", "cells").join(others, "node"), "node")
                .select("region", "node", "component", "cells", "others").repartition("region").sortWithinPartitions("region", "node"))
        step = materialize(rows.mapInArrow(lambda x, i=start, n=nearest: _open_pairs(x, float(t), i, n), "a long, b long").distinct(), spark, "pairs")
        more = nearest or bool(step.where("a is null").take(1))
        pairs = materialize(step.where("a is not null").join(tested, ["a", "b"], "left_anti"), spark, "pairs")
        tested, start, nearest = tested.union(pairs), start if nearest else start + PIVOTS_AT_ONCE, False
    least = (sets.join(links, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component")))
    root = least.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = least.join(root, "component").select("node", "component_id")
    return (profile.join(ids, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "node"))


def _within(batches: Iterator[pa.RecordBatch], t: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            near = ~_too_far(_cells(batch.column(2)), _cells(batch.column(3)), t)
            yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(near))


def drop_near_copies(docs: DataFrame, text_col: str = "text", *, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep one row of each group of linked documents, the first in table order.

    Rows without words are no copies of anything and all stay, as do all columns.  Repeated
    rows, repeated ids and null ids need no care: rows are told apart by their own number.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    docs = materialize(docs.withColumn(row, F.monotonically_increasing_id()), docs.sparkSession, "numbered")
    linked = jaccard_components(docs, row, text_col, shingle=shingle, threshold=threshold)
    copies = linked.where(F.col("component_id") != F.col(row)).select(row)
    return docs.join(copies, row, "left_anti").drop(row)
