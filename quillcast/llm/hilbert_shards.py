"""Cut a corpus into shards along a Hilbert curve over its metadata.

Source, language and text length are quantised into equal shares of the rows, the three
codes give a position on a Hilbert curve, and the curve is cut into runs of equally many rows.
Neighbours on the curve are near in all three dimensions, so each shard spans a narrow
range of every one and readers can skip shards by their minima and maxima.

Everything is built-in functions.  No sort runs over all rows: rows are numbered within
small cells of the curve, and only the cells' counts are summed up.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.sources.sinks import materialize

BITS = 4
SPLIT = 256
OVERHEAD = 16


def curve_position(point: tuple[int, ...], bits: int = BITS) -> int:
    """Position on the Hilbert curve of a point with coordinates below ``2**bits``.

    Skilling's transform: undo the excess rotations from the highest bit down, Gray-encode,
    then interleave the bits.
    """
    x = list(point)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            if x[i] & high:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = 0
    for level in range(1, bits):
        if x[-1] >> level & 1:
            turn ^= (1 << level) - 1
    return int("".join(str((c ^ turn) >> k & 1) for k in range(bits - 1, -1, -1) for c in x), 2)


def hilbert_index(codes: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of integer columns below ``2**bits``, looked up in a constant array."""
    cells = product(range(1 << bits), repeat=len(codes))
    table = F.expr(f"array({','.join(str(curve_position(c, bits)) for c in cells)})")
    cell = reduce(lambda a, b: F.shiftleft(a, bits) + b, codes)
    return F.get(table, cell.cast("int"))


def _text_codes(docs: DataFrame, columns: dict[str, str], steps: int) -> dict[str, Column]:
    """For each ``name: column``, the code below ``steps`` of its whole value's rank among the rows (null first).

    The distinct values are counted, sorted across tasks and summed up; only the values at which
    a new share of the rows begins come back.
    """
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.col(c).cast("string").alias("value")) for k, c in columns.items()]))
    counts = docs.select(values.alias("v")).groupBy("v.name", "v.value").agg(F.count("*").alias("rows"))
    counts = materialize(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()),
                         docs.sparkSession, "value-counts")
    parts = counts.groupBy("name", "part").agg(F.sum("rows").alias("rows"))  # a few rows per task
    earlier = Window.partitionBy("name").orderBy("part")
    parts = parts.select("name", "part", (F.sum("rows").over(earlier) - F.col("rows")).alias("start"),
                         F.sum("rows").over(Window.partitionBy("name")).alias("total"))
    upto = F.col("start") + F.sum("rows").over(Window.partitionBy("name", "part").orderBy("value"))
    cuts = (counts.join(F.broadcast(parts), ["name", "part"]).withColumn("upto", upto)
            .withColumn("passed", F.expr(f"upto * {steps} div total - (upto - rows) * {steps} div total"))
            .where("passed > 0 and upto < total").select("name", "value", "passed").collect())
    code = {k: F.lit(0) for k in columns}
    for name, value, passed in cuts:
        text = F.col(columns[name]).cast("string")
        code[name] += F.when(text.isNotNull() if value is None else text > F.lit(value), passed).otherwise(0)
    return code


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Add ``size``, ``text_crc32``, ``curve``, ``shard`` and ``slot`` to every row of ``docs``.

    Shards hold equally many rows, give or take one; ``slot`` numbers a shard's rows from 0
    without gaps.  ``size`` is the UTF-8 length of the text plus 16.  Null metadata sort first, a
    null text has no bytes and a null checksum.  Equal texts of one source and language share a cell, though
    a large group of them is spread over it and may be cut into several shards.  Repeated rows are numbered in either order; existing columns of
    these names are replaced.  With fewer rows than shards some shards stay empty.
    """
    steps = 1 << BITS
    text = F.col(text_col)
    length = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    shares = [k / steps for k in range(1, steps)]
    cuts = docs.select(length.alias("n")).agg(F.percentile_approx("n", shares, 1000)).first()[0]
    code = _text_codes(docs, {"_s": source_col, "_l": lang_col}, steps)
    code["_n"] = sum((F.when(length > F.lit(v), 1).otherwise(0) for v in cuts or []), F.lit(0))
    kept = [c for c in docs.columns if c not in ("size", "text_crc32", "curve", "shard", "slot")]
    placed = (docs.select(*[F.col(c).alias(f"in{i}") for i, c in enumerate(kept)], F.col(id_col).alias("_id"), (length + OVERHEAD).alias("size"),
                          F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), *[c.alias(n) for n, c in code.items()])
              .withColumn("curve", hilbert_index([F.col("_s"), F.col("_l"), F.col("_n")])).drop("_s", "_l", "_n")
              .withColumn("_part", F.pmod(F.xxhash64("text_crc32", "_id"), F.lit(SPLIT))))

    counts = placed.groupBy("curve", "_part").agg(F.count("*").alias("_rows"))
    within = Window.partitionBy("curve").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
    curve = counts.groupBy("curve").agg(F.sum("_rows").alias("_rows"))  # at most 4096 rows
    total = curve.agg(F.sum("_rows")).first()[0] or 0
    along = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    curve = curve.select("curve", F.coalesce(F.sum("_rows").over(along), F.lit(0)).alias("_start"))
    starts = counts.join(curve, "curve").select("curve", "_part", (F.col("_start") + F.col("_before")).alias("_start"))

    order = Window.partitionBy("curve", "_part").orderBy("text_crc32", "_id")
    rank = F.col("_start") + F.row_number().over(order) - 1
    shard = F.expr(f"cast(_rank * {n_shards} div {max(total, 1)} as int)")
    first = F.expr(f"(cast(shard as bigint) * {total} + {n_shards - 1}) div {n_shards}")
    return (placed.join(starts, ["curve", "_part"]).withColumn("_rank", rank).withColumn("shard", shard)
            .select(*[F.col(f"in{i}").alias(c) for i, c in enumerate(kept)], "size", "text_crc32", "curve", "shard", (F.col("_rank") - first).alias("slot")))


def corpus_shards(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """The place of every document in shards of equal row counts, without the texts."""
    light = docs.select("doc_id", "text", "lang", "source")
    return assign_shards(light, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
