"""Stored tables that every run brings up to date while earlier results stay readable.

A published table is a folder with one data folder per run and a log of versions.  A version lists, for each of its parts, the
folder that holds it, and becomes the current one when its lines are appended to the log, in one commit.  So readers see
either the last version or the new one, a run that dies half-way changes nothing, and a run that touches a few
parts leaves the files of all others as they are.  Nothing is deleted; old data folders can be removed once no reader needs them.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillcast.session import shared_path

LOG_SCHEMA = "version long, run string, part string, folder string, schema string"


def stable_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path below the shared folder that is the same in every run over ``data_dir``."""
    data_dir = data_dir.rstrip("/")
    return shared_path(spark, "tables", f"{data_dir.rsplit('/', 1)[-1]}-{zlib.crc32(data_dir.encode()):08x}", *parts)


def _current(spark: SparkSession, root: str) -> list:
    """The log's lines of the current version; none if nothing was ever published."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/versions")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return []
        raise
    newest = log.agg(F.max(F.struct("version", "run"))).first()[0]
    return log.where((F.col("version") == newest[0]) & (F.col("run") == newest[1])).collect() if newest else []


def _read(spark: SparkSession, root: str, lines: list) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(lines[0].schema))
    folders = [f"{root}/{line.folder}" for line in lines if line.folder]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the table below ``root``, or None if there is none yet."""
    lines = _current(spark, root)
    return _read(spark, root, lines) if lines else None


def _commit(spark: SparkSession, root: str, before: list, parts: dict[str, str | None], schema: T.StructType) -> DataFrame:
    run, version = uuid.uuid4().hex, 1 + max((line.version for line in before), default=0)
    rows = [(version, run, part, folder, schema.json()) for part, folder in parts.items()]
    lines = spark.createDataFrame(rows, LOG_SCHEMA)
    lines.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return _read(spark, root, lines.collect())


def publish(df: DataFrame, root: str) -> DataFrame:
    """Replace the whole table below ``root`` and return what was written."""
    spark, folder = df.sparkSession, f"data/{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    return _commit(spark, root, _current(spark, root), {"": folder}, df.schema)


def extend(df: DataFrame, root: str) -> DataFrame:
    """Add the rows of ``df`` to the table below ``root``, beside those it holds, and return the whole table."""
    spark, before, folder = df.sparkSession, _current(df.sparkSession, root), f"data/{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    return _commit(spark, root, before, {line.part: line.folder for line in before} | {folder: folder}, df.schema)


def upsert(fresh: DataFrame, root: str, keys: Sequence[str], part: str, initial: DataFrame | None = None) -> DataFrame:
    """Put the rows of ``fresh`` into the table below ``root``, replacing stored ones with equal ``keys``.

    ``part`` is an SQL expression over the keys, such as a date's month, that divides the table into parts.  Only parts in
    which a row is new or differs are written again, so a rerun writes nothing.  A table that doesn't exist yet starts from
    ``initial``.  Keys must be unique in both inputs; null keys count as equal.  Parts need plain names (letters, digits, ``-``), which
    pass through the driver.
    """
    spark = fresh.sparkSession
    before = _current(spark, root)
    if before:
        stored, touched = _read(spark, root, before), None
    else:
        stored, touched = fresh.limit(0) if initial is None else initial, []
    stored = stored.select(fresh.columns)
    name = F.coalesce(F.expr(part).cast("string"), F.lit(""))
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in fresh.columns]
    if touched is None:
        changed = fresh.alias("f").join(stored.alias("s"), same, "left_anti")
        touched = [r.part for r in changed.select(name.alias("part")).distinct().collect()]
        if not touched:
            return stored
    match = [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in keys]
    old, new = (d.where(name.isin(touched)) if touched else d for d in (stored, fresh))
    merged = old.alias("s").join(new.alias("f"), match, "left_anti").unionByName(new).withColumn("part_", name)
    folder = f"data/{uuid.uuid4().hex}"
    merged.repartition("part_").write.partitionBy("part_").parquet(f"{root}/{folder}")
    stored = spark.read.schema(f"{fresh.schema.toDDL()}, part_ string").parquet(f"{root}/{folder}")
    written = [r.part_ for r in stored.select("part_").distinct().collect()]
    parts = {line.part: line.folder for line in before if line.folder} | {p or "": f"{folder}/part_={p or '__HIVE_DEFAULT_PARTITION__'}" for p in written}
    return _commit(spark, root, before, parts or {"": None}, fresh.schema)
