"""Salted equi-joins for hot keys.

When many rows of the large side share a key (a popular EAN in request
logs) while the other side holds only a few rows per key (one per chain),
the large side gets a salt derived from its own columns and the small side
is replicated once per salt value.  Each large row still meets exactly the
small rows of its key, but a hot key is spread over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16
_SALT = "_salt"


def salted_join(
    large: DataFrame, small: DataFrame, keys: list[str], salt_from: list[str], salts: int = SALTS, how: str = "inner"
) -> DataFrame:
    """``large.join(small, keys, how)`` with hot keys spread over ``salts`` tasks."""
    salted = large.withColumn(_SALT, F.pmod(F.xxhash64(*salt_from), F.lit(salts)).cast("int"))
    replicated = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


# Largest side, in rows, that may be broadcast on the strength of a count.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting at most ``max_rows + 1`` of its rows.

    Beyond the bound the frame is returned unmarked and the planner picks a
    shuffle join.  Meant for sides whose size is bounded by the archive
    listing (routing, commit marks), checked once per query start.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
