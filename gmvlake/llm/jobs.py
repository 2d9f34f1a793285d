"""Text-corpus jobs over the tables of a folder: ``documents``, ``labels``, ``benchmark``, ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvlake.llm import bpe_stream, decontaminate, line_frequency, quality, substrings, token_counts, token_files, toxicity, warc
from gmvlake.llm import near_duplicates as near
from gmvlake.llm.alignment import Tokenizers, aligned
from gmvlake.llm.vocabulary import Vocabulary
from gmvlake.session import fresh_folder

#: Vocabulary file, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
#: A second vocabulary there, which token alignment compares with the first.
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> Vocabulary:
    """The vocabulary the jobs tokenize with."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near.near_duplicates(_table(spark, folder, "documents"), width=2, percent=80)


def substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents after removing 50-word passages that an earlier document has."""
    return substrings.removal_digests(_table(spark, folder, "documents"), length=50)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a block table and describe each document as read back."""
    path = fresh_folder(spark, "token-files")
    token_files.write(_table(spark, folder, "documents"), vocabulary(), path, end_id=2)
    return token_files.read(spark, path, digests=True)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode them again, and return digests of both."""
    return bpe_stream.round_trip_digests(_table(spark, folder, "documents"), vocabulary())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of all documents, and whether they exceed 1,024 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), vocabulary(), limit=1024)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a record table and list its records as read back."""
    path = fresh_folder(spark, "archive")
    warc.write(_table(spark, folder, "pages"), path)
    return warc.read(spark, path)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counters and the boilerplate verdict of all documents; a document's host is its source."""
    return line_frequency.judged(_table(spark, folder, "documents"), host="source")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model of the labels outside the held-out fifth."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scores = quality.scored(documents, quality.fit(documents, _table(spark, folder, "labels")))
    return scores.select("doc_id", quality.held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= quality.LEAST_SCORE).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with up to one word edit in five words."""
    return decontaminate.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model of the labels outside the held-out fifth, and its toxic passages."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scores = toxicity.scored(documents, toxicity.fit(documents, _table(spark, folder, "labels")))
    return scores.select("doc_id", quality.held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the two vocabularies align in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        tokenizers = Tokenizers(vocabulary(), file.read())
    return aligned(_table(spark, folder, "documents"), tokenizers, digests=True).withColumnRenamed("groups", "groups_sha256")
