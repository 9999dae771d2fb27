"""One record per product, agreed on by the retailers that list it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.text import strip_text_col
from gondola.operators.chains import EAN
from gondola.plans.storage import staged


def _most_used(uses: DataFrame, text: str) -> DataFrame:
    """Per EAN, the ``text`` that most retailers use; the first in code-point order among equals."""
    votes = uses.where(strip_text_col(text) != "").groupBy(EAN, text).agg(F.count_distinct("inner_zip").alias("votes"))
    return votes.groupBy(EAN).agg(F.min(F.struct(-F.col("votes"), text))[text].alias(text))


def product_master(lines: DataFrame) -> DataFrame:
    """One row per EAN of ``lines``, price lines of any number of days with their inner_zip and feed_date.

    A retailer, known by its inner ZIP's name, has one vote for each description and each brand that it ever gave the
    EAN, so neither large retailers nor long histories outvote others.  Blank texts get no vote.
    """
    texts = ("productos_descripcion", "productos_marca")
    # Lines repeat these few texts for every branch and day: all else works on the distinct uses.
    uses = staged(
        lines.where(F.col(EAN).isNotNull())
        .groupBy(EAN, "inner_zip", *texts)
        .agg(F.min("feed_date").alias("first_seen"), F.max("feed_date").alias("last_seen")),
        "product-texts",
    )
    seen = uses.groupBy(EAN).agg(
        F.count_distinct("inner_zip").alias("retailers"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    for text in texts:
        seen = seen.join(_most_used(uses, text), EAN, "left")
    return seen.select(EAN, *texts, "retailers", "first_seen", "last_seen")
