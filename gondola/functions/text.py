"""Text helpers: search patterns, header names and description folding."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Leading/trailing white space, Unicode-aware (tabs, newlines, no-break spaces).
_EDGE_SPACE_U = r"(?U)^\s+|\s+$"


def strip_text(text: str | None) -> str | None:
    """Strip a search argument on the caller's side; None stays None."""
    return None if text is None else text.strip()


def strip_text_col(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE_U, "")


def like_contains_pattern(text: str) -> str:
    """Search text → LIKE pattern matching it anywhere in a description.

    '%' and '_' in the text keep their wildcard meaning; a backslash is an
    ordinary character, so it is doubled to escape Spark's default escape.
    """
    return "%" + text.replace("\\", "\\\\") + "%"


def like_contains_pattern_col(col: Column) -> Column:
    return F.concat(F.lit("%"), F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def normalise_header_name(col: Column) -> Column:
    """Header name as bound: trimmed and lower-cased."""
    return F.lower(strip_text_col(col))


def split_header(header: Column) -> Column:
    """'A | b|C ' → ['a', 'b', 'c']; NULL stays NULL."""
    return F.transform(F.split(header, r"\|", -1), lambda x: F.lower(strip_text_col(x)))


# A name in a header: one that begins with a quote may hold separators and line ends up to the closing quote.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_NAME = rf'(?:{_QUOTED}[^|\r\n]*+|(?!")[^|\r\n]*+)'
_FIRST_LINE = rf"^\uFEFF?+(?:[ \t]*+(?:\r\n|\r|\n))*+(?![ \t]*+\z)({_NAME}(?:\|{_NAME})*+)(?=[\r\n]|\z)"


def first_line_names(text: Column) -> Column:
    """Names in the first line of a file's text that is not blank; NULL without one or where its quote stays open."""
    line = F.regexp_extract(text, _FIRST_LINE, 1)
    names = F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(rf"\|({_NAME})"), F.lit(1))
    quoted = lambda name: F.regexp_extract(name, f"^{_QUOTED}", 0)
    plain = lambda name: F.concat(
        F.replace(F.regexp_extract(quoted(name), '(?s)^"(.*)"$', 1), F.lit('""'), F.lit('"')),
        F.substring(name, F.char_length(quoted(name)) + 1, F.char_length(name)),
    )
    return F.when(line != "", F.transform(names, lambda name: normalise_header_name(plain(name))))


def normalise_header_text(name: str) -> str:
    return name.strip().lower()


_SPACE_RUN = re.compile(r"\s+")


def fold_text(text: str | None) -> str | None:
    """Accent-free, lower-case, single-spaced form of a description."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    no_marks = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACE_RUN.sub(" ", no_marks.lower()).strip()


@pandas_udf(T.StringType())
def fold_description(s: pd.Series) -> pd.Series:
    """Vectorised ``fold_text`` for a description column (Arrow batches)."""
    return s.map(fold_text, na_action="ignore")
