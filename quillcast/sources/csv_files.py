"""Whole CSV files held as rows of a table, read by header name into typed rows."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.session import ship_package
from quillcast.sources.tables import read_table

#: Result column by header name.
ARTICLE_FIELDS = {"_id": "doc_id", "pub_date": "pub_date", "abstract": "abstract", "headline.main": "headline"}
SENTIMENT_FIELDS = {"date": "date", "sentiment": "sentiment"}


def _records(batches: Iterator[pa.RecordBatch], headers: list[str]) -> Iterator[pa.RecordBatch]:
    names = ["file_id", "topic", *headers]
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for file_id, topic, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows = csv.reader(io.StringIO(content or "", newline=""))
            place = {name: i for i, name in enumerate(next(rows, []))}
            at = [place.get(h, -1) for h in headers]
            records = [[(r[i] or None) if 0 <= i < len(r) else None for i in at] for r in rows if r]
            columns = [pa.array([r[k] for r in records], pa.string()) for k in range(len(headers))]
            yield pa.record_batch([pa.array([file_id] * len(records), pa.int64()), pa.array([topic] * len(records), pa.string()),
                                   *columns], names)


def read_csv_contents(files: DataFrame, kind: str, fields: dict[str, str]) -> DataFrame:
    """``file_id``, ``topic`` and the named fields of every record of the files of one kind.

    Fields are matched by header name; one that a file lacks, and an empty one, is null.
    Quoted text may hold commas, line breaks and doubled quotes and stays as it is.
    """
    ship_package(files.sparkSession)
    headers = list(fields)
    schema = ", ".join(f"`{h}` string" for h in headers)
    rows = files.filter(F.col("kind") == kind).select("file_id", "topic", "content").mapInArrow(
        lambda b: _records(b, headers), f"file_id long, topic string, {schema}")
    return rows.select("file_id", "topic", *[F.col(f"`{h}`").alias(name) for h, name in fields.items()])


def import_article_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles of all stored article files, whatever their columns and column order."""
    return read_csv_contents(read_table(spark, data_dir, "csv_files"), "articles", ARTICLE_FIELDS)


def import_sentiment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment of all stored sentiment files."""
    rows = read_csv_contents(read_table(spark, data_dir, "csv_files"), "sentiment", SENTIMENT_FIELDS)
    return rows.withColumns({"date": F.col("date").cast("date"), "sentiment": F.col("sentiment").cast("double")})
