"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of stored tables, and returns a DataFrame.  Write a stage's result
before starting the next one: every stage reads its input more than once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import byte_pairs, compression_quality, mixing, near_duplicates, repeated_lines
from rillet.llm.columns import unused_prefix
from rillet.session import ensure_checkpoint_dir
from rillet.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier takes for good text."""
    model = compression_quality.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    name = unused_prefix(docs) + "score"
    return compression_quality.score(docs, model, name).where(F.col(name) >= 0.5).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with no word left go."""
    cut = repeated_lines.remove_repeated_lines(docs)
    left = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated so that sources reach their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``token_ids``."""
    return byte_pairs.encode_documents(docs, byte_pairs.read_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("repeated lines", cut_repeats),
    ("near duplicates", keep_one_of_each),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    The result of each stage but the last is written as Parquet to a new
    folder beside the session's checkpoints and read from there.
    """
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
