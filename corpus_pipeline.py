"""Turn raw documents into a training corpus: five stages, each written before the next begins.

Documents of low quality go, one document of each group of near duplicates
stays, documents that hold benchmark passages go, sources are mixed to their
weights, and the result is dealt into balanced shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadstar.llm import decontamination, mixing, near_duplicates, quality_model, sharding
from roadstar.llm.common import table
from roadstar.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mixing.take_mix(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.add_shards(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` at ``sf_dir``; returns the sharded corpus.

    Each stage's result is written as Parquet below the session's checkpoint
    folder, so that a later stage that fails can be run again from there.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
