"""Declared schemas of the landed tables and a reader that enforces them.

Timestamps land as zone-less microseconds.  They are read as Spark
``TIMESTAMP`` values in the session zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _I, _F, _TS = (T.StringType(), T.DateType(), T.LongType(), T.IntegerType(),
                           T.DoubleType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "csv_files": _schema(("file_id", _L), ("path", _S), ("kind", _S), ("topic", _S), ("content", _S)),
    "articles": _schema(("article_id", _L), ("topic", _S), ("pub_date", _S), ("abstract", _S),
                        ("headline", _S), ("section", _S), ("outlet", _S), ("word_count", _I),
                        ("shard", _S), ("fetched_at", _TS)),
    "page_log": _schema(("fetch_id", _L), ("run_id", _L), ("topic", _S), ("begin_date", _D),
                        ("end_date", _D), ("page", _I), ("status", _I), ("attempts", _I),
                        ("body", _S), ("fetched_at", _TS)),
    "observations": _schema(("obs_id", _L), ("series", _S), ("area", _S), ("date", _D),
                            ("value", _F), ("published_at", _TS)),
    "bars": _schema(("bar_id", _L), ("symbol", _S), ("date", _D), ("open", _F), ("high", _F),
                    ("low", _F), ("close", _F), ("volume", _L), ("ingested_at", _TS)),
    "instruments": _schema(("symbol", _S), ("area", _S), ("role", _S), ("asset_class", _S),
                           ("currency", _S), ("listed_on", _D), ("news_topic", _S)),
    "sentiment_history": _schema(("row_num", _L), ("topic", _S), ("date", _D), ("sentiment", _F)),
    "lexicon": _schema(("token", _S), ("valence", _F), ("kind", _S)),
    "forecast_log": _schema(("forecast_id", _L), ("run_date", _D), ("symbol", _S), ("model", _S),
                            ("target_date", _D), ("prediction", _F), ("published_at", _TS)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name and conform it to its declared schema.

    Columns are cast by name, so a wider file still yields exactly the
    declared columns; a missing column is a read error.
    """
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(data_dir, name))
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_dated_csv(spark: SparkSession, path: str, schema: T.StructType,
                   ordinal: bool = False) -> DataFrame:
    """Read a header CSV keyed by a date column with a declared schema.

    With ``ordinal`` the file starts with an unnamed row-number column, which
    is read as a long and dropped.  Values that do not fit the schema fail the
    read (``FAILFAST``) instead of becoming nulls.
    """
    fields = ([T.StructField("_ordinal", T.LongType())] if ordinal else []) + list(schema.fields)
    df = (spark.read.schema(T.StructType(fields)).option("header", True).option("mode", "FAILFAST")
          .option("dateFormat", "yyyy-MM-dd").csv(path))
    return df.drop("_ordinal") if ordinal else df
