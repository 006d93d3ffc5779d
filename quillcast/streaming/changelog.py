"""Stream results kept as append-only change logs.

Spark's own streaming state holds the current row of every key.  A micro-batch appends
only the rows it changed, in a folder of its own, so it costs its own rows whatever has
landed before.  A batch that is replayed after a restart overwrites its folder with the
same rows.  The table behind a log is the last change of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream over a folder with its subfolders, or over one file.

    Without ``max_files_per_trigger`` a micro-batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # File streams start from folders or patterns; this pattern matches just the path.
    return reader.parquet(f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]")


class ChangeLog:
    """Rows that the micro-batches of one stream changed, below ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root = spark, root
        self.schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        # An empty first folder lets the log be read before any batch has run.
        spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{root}/start")

    def follow(self, changes: DataFrame, checkpoint: str,
               prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
        """Append the changes of all available input; progress is kept in ``checkpoint``."""
        def append(batch: DataFrame, batch_id: int) -> None:
            rows = prepare(batch).withColumn("batch", F.lit(batch_id).cast("long"))
            rows.write.mode("overwrite").parquet(f"{self.root}/{batch_id:012d}")

        query = (changes.writeStream.outputMode("update").foreachBatch(append)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def rows(self) -> DataFrame:
        """All changes so far."""
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(self.root)

    def current(self, keys: Sequence[str]) -> DataFrame:
        """The last change of each key."""
        rest = [f.name for f in self.schema.fields if f.name not in (*keys, "batch")]
        last = self.rows().groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("last"))
        return last.select(*keys, "last.*")
