"""Column functions: ID cleaning, price parsing, text folding."""

from __future__ import annotations

import pytest

from gondola.functions.ids import clean_id
from gondola.functions.prices import parse_price, price_problem
from gondola.functions.text import fold_description, fold_text, like_contains_pattern


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("1.0", "1"),
        ("10.0", "10"),
        ("007", "007"),
        ("1.00", "1.00"),
        (" 1.0 ", " 1.0 "),
        ("1.0.0", "1.0"),
        (".0", ""),
        ("nan", None),
        ("nan.0", None),
        (None, None),
        ("7790000000011.0", "7790000000011"),
        ("1.0\n", "1.0\n"),
    ],
)
def test_clean_id(spark, raw, cleaned):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(clean_id("v")).first()[0] == cleaned


@pytest.mark.parametrize(
    "raw, value, problem",
    [
        ("1234.50", 1234.5, None),
        ("1234", 1234.0, None),
        (" 99.90 ", 99.9, None),
        ("-1", -1.0, "non_positive"),
        ("0", 0.0, "non_positive"),
        ("0.00", 0.0, "non_positive"),
        ("1234,50", None, "unparsable"),
        ("NA", None, "unparsable"),
        ("nan", None, "unparsable"),
        ("inf", None, "unparsable"),
        ("1e5", None, "unparsable"),
        (".5", None, "unparsable"),
        ("", None, "missing"),
        ("   ", None, "missing"),
        (None, None, "missing"),
    ],
)
def test_price_parsing(spark, raw, value, problem):
    df = spark.createDataFrame([(raw,)], "v string")
    got = df.select(parse_price("v"), price_problem("v")).first()
    assert got[0] == value and got[1] == problem


def test_like_pattern_keeps_wildcards_and_literal_backslash():
    assert like_contains_pattern("a%b_c\\d") == "%a%b_c\\\\d%"


def test_fold_text():
    # Made-up descriptions with accents, a no-break space and odd spacing.
    assert fold_text("  Café  Molido  ÑANDÚ ") == "cafe molido nandu"
    assert fold_text(None) is None


def test_fold_description_udf(spark):
    df = spark.createDataFrame([("Jabón  EN\tPolvo",), (None,)], "d string")
    assert [r[0] for r in df.select(fold_description("d")).collect()] == ["jabon en polvo", None]
