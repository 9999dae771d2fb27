"""Small table helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.plans.storage import staged

__all__ = ["packed", "read_table", "staged", "text_or_empty", "unpacked"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed(docs: DataFrame, *extra: Column) -> DataFrame:
    """``doc_id`` as ``_id``, the whole row as ``_row``, and ``extra``, so that no column of ``docs`` can clash with others."""
    return docs.select(F.col("doc_id").alias("_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *extra)


def unpacked(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The packed rows' ``columns`` again, with ``text`` for their text and its character count kept in step."""
    with_new = rows.withColumn("_text", text)
    new = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return with_new.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in columns])


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
