"""Writers for published tables.

Every writer overwrites its target and returns the table read back from
storage, so later steps start from durable files rather than a long lineage
(which also lets a job survive the loss of executors holding shuffle data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORECAST_CSV_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("model", T.StringType()),
])


def overwrite_table(df: DataFrame, path: str, spark: SparkSession | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the written table."""
    spark = spark or df.sparkSession
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and continue from the files.

    Cuts the lineage before expensive fan-outs, so a lost executor costs a
    re-read of the written table instead of recomputing the whole upstream.
    """
    from quillcast.session import shared_path
    return overwrite_table(df, shared_path(spark, "staging", name, unique=True), spark)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV; a missing value is an empty field."""
    (df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def publish_forecast_csv(table: DataFrame, out_dir: str) -> None:
    """Write ``(symbol, model, date, prediction, actual)`` as one CSV folder per symbol and model.

    Folders are ``symbol=<s>/model=<m>``.  The table replaces the last publication as a
    whole, so forecasts of a symbol that drops out don't stay published.  Rows are sorted by date inside a
    single file per folder, so writing the same table twice gives the same
    file contents.
    """
    rows = (table.select("symbol", "model", "date", "prediction", "actual")
            .repartition("symbol", "model").sortWithinPartitions("symbol", "model", "date"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("header", True).option("dateFormat", "yyyy-MM-dd")
     .partitionBy("symbol", "model").csv(out_dir))


def read_forecast_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read published forecast folders back with a declared schema (fails on bad values)."""
    df = (spark.read.schema(FORECAST_CSV_SCHEMA).option("header", True)
          .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").csv(out_dir))
    return df.select("symbol", "model", "date", "prediction", "actual")
