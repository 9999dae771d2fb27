"""Price parsing.

Prices arrive as text.  A usable price is its trimmed text written as a plain
decimal: an optional '-', digits, then optionally '.' and digits.  Anything
else (``NA``, ``nan``, ``inf``, ``12,5``, blanks) becomes NULL instead of
failing the load or, worse, becoming NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimmed text of a plain decimal price.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

# White space trimmed from prices: space, tab, LF, VT, FF and CR.
_SPACE_CHARS = " \t\n\u000b\f\r"

# Quarantine reasons for a list price that cannot be used.
REASON_MISSING = "missing"
REASON_UNPARSABLE = "unparsable"
REASON_NON_POSITIVE = "non_positive"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed_price_text(col: Column | str) -> Column:
    return F.btrim(_col(col), F.lit(_SPACE_CHARS))


def parse_price(col: Column | str) -> Column:
    """Text → double, or NULL when the trimmed text is not a plain decimal."""
    plain = lambda t, other: F.when(t.rlike(PLAIN_DECIMAL), t.cast("double")).otherwise(other)
    # Most prices have nothing to trim, and trimming takes longer than the rest.
    return plain(_col(col), plain(trimmed_price_text(col), F.lit(None).cast("double")))


def is_valid_price(col: Column | str) -> Column:
    """A parsed price counts when it is not NULL and greater than zero."""
    c = _col(col)
    return c.isNotNull() & (c > 0)


def price_problem(col: Column | str) -> Column:
    """Why a raw list price is unusable: 'missing', 'unparsable', 'non_positive' or NULL."""
    t = trimmed_price_text(col)
    return (
        F.when(t.isNull() | (t == ""), F.lit(REASON_MISSING))
        .when(~t.rlike(PLAIN_DECIMAL), F.lit(REASON_UNPARSABLE))
        .when(t.cast("double") <= 0, F.lit(REASON_NON_POSITIVE))
    )
