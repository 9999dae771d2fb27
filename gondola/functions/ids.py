"""Identifier cleaning.

Retailers that export IDs through a float column write ``12.0`` instead of
``12`` and ``nan`` for a missing value, which breaks joins between the price,
branch and merchant files.  Cleaning drops exactly one trailing ``.0`` and
turns the literal ``nan`` into NULL; nothing else changes (no trimming, no
leading-zero removal), so ``007``, ``1.00`` and `` 1.0 `` stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.schema import ID_COLUMNS


def clean_id(col: Column | str) -> Column:
    """Drop one trailing '.0', then map 'nan' to NULL; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    # A suffix test and a substring, not a regex: this runs on every ID cell.
    stripped = F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)
    return F.when(stripped == F.lit("nan"), F.lit(None).cast("string")).otherwise(stripped)


def clean_ids(df: DataFrame, columns=ID_COLUMNS) -> DataFrame:
    """Clean whichever of the identifier columns the frame has."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: clean_id(c) for c in present}) if present else df
