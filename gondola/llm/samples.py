"""Which labelled documents a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for the documents kept back for measuring: a checksum of ``doc_id`` falls into ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
