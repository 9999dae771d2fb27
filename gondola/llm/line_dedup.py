"""Removal of lines that many documents share, such as menus and notices.

A line is compared by its key: white space stripped at both ends and A-Z in
lower case.  A key of at least ``min_chars`` characters found in at least
``min_docs`` documents stays only in the largest ``doc_id`` that holds it.

Only fixed-size hashes of the lines are shuffled and counted; the texts move
once, when each document meets the positions of its dropped lines.

Null and empty texts count as one empty line.  Rows that repeat a ``doc_id``
count as one document and are treated alike; a row without ``doc_id`` loses
no lines and makes none repeat.  Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.tables import packed, staged, text_or_empty, unpacked

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Positions (from 0) of the lines each document loses: doc_id, dropped."""
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(_lines()).alias("position", "line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", "position", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    lines = staged(lines, "line-hashes")
    frequent = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    # Read back with its known size, it is broadcast if small; otherwise Spark can split the rows of a hot line.
    frequent = staged(frequent, "frequent-lines")
    return (
        lines.join(frequent, ["h1", "h2"])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("dropped"))
    )


def _remaining(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """The packed rows of ``docs`` with their lines, the positions of dropped ones and the text that is left."""
    dropped = repeated_lines(docs, min_chars, min_docs).withColumnsRenamed({"doc_id": "_of", "dropped": "_dropped"})
    # array_except looks positions up in a hash set and keeps their order.
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    joined = packed(docs, _lines().alias("_lines")).join(dropped, F.col("_id") == F.col("_of"), "left")
    return joined.withColumn("_left", F.when(F.col("_dropped").isNull(), text_or_empty("_row.text")).otherwise(text))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without its repeated lines, plus ``n_lines`` (before) and ``n_dropped``, which replace columns of these names."""
    rows = _remaining(docs, min_chars, min_docs)
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return rows.select(
        *[(F.col("_left") if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in columns],
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with the same columns, without its repeated lines."""
    return unpacked(_remaining(docs, min_chars, min_docs), docs.columns, F.col("_left"))
