"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before it kept, and the folder with ``labels`` and ``benchmark``; all but the last return the
columns of ``documents``. Run one step at a time to inspect what it keeps, or all with ``run``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvlake.llm import bpe_stream, decontaminate, jobs, near_duplicates, quality, substrings
from gmvlake.llm.tables import broadcast_if_small, written


def _without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents`` whose ``doc_id`` is not in ``dropped``; those without an id stay."""
    return documents.join(broadcast_if_small(written(dropped.select("doc_id").distinct(), "dropped")), "doc_id", "left_anti").select(documents.columns)


def keep_good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.scored(documents, model).where(F.col("quality_score") >= quality.LEAST_SCORE).select(documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id."""
    return _without(documents, near_duplicates.near_duplicates(documents, width=5, percent=80).where(~F.col("kept")))


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; texts left without words go."""
    cut = substrings.without_repeats(documents, length=50)
    return cut.where(F.col("text").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(documents, decontaminate.leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return bpe_stream.encode(documents, jobs.vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the checkpoint area and read back."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        documents = written(stage(spark, documents, folder), "corpus")
    return documents
