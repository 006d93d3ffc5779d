"""From raw documents to training shards.

Each stage is a function of the session, the documents that the stage before kept, and the
folder with the other tables.  Its result is written as Parquet to the shared folder and
read back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm import decontamination, hilbert_shards, jaccard_join, language_crf, source_mix
from quillcast.sources.sinks import materialize

N_SHARDS = 40


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document the language that the model finds, also where another one was stored.

    The model learns from the stored languages.  Documents without a text or without any letter are
    in no language and are dropped.  Where no document names its language there is nothing to learn, and all stay as they are.
    """
    model = language_crf.train(docs)
    if model is None:
        return docs
    found = language_crf.identify_languages(docs, model).where(F.col("lang_pred") != language_crf.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    keyed = docs.select(F.struct("*").alias("row"), decontamination.document_key("doc_id", "text").alias("key"))
    return keyed.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the training words, repeating documents where needed, in training order."""
    return source_mix.training_order(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the mix in shards that readers can skip by source, language and length."""
    placed = hilbert_shards.assign_shards(docs, N_SHARDS)
    return placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
