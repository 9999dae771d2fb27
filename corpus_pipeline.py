"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it left, and its result is written as
Parquet before the next begins, so a failed run can go on from the last full stage.  All
but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm import line_dedup, minhash, packing, passages, quality
from gondola.llm.tables import read_table, staged


def quality_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier, trained on the folder's labels, finds to be of low quality."""
    return quality.drop_low_quality(docs, read_table(spark, folder, "labels"))


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that at least five documents share from all but one."""
    return line_dedup.without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave passages that stand in several places in one of them only."""
    return passages.drop_repeated_passages(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and give every piece its place in a training sequence.

    Only the pieces' lengths go through the packing tasks; their ids join the places afterwards.
    """
    pieces = staged(packing.token_pieces(docs).withColumn("key", F.monotonically_increasing_id()), "pieces")
    places = staged(packing.pack_pieces(pieces.drop("ids")).select("key", "sequence_id", "offset"), "places")
    return pieces.join(places, "key").drop("key")


STAGES = [
    ("quality classifier", quality_filter),
    ("line dedup", repeated_lines),
    ("near-duplicate removal", near_duplicates),
    ("passage dedup", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's ``documents`` through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
