"""ID cleaning against a plain-Python statement of the rule, on generated values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from gondola.functions.ids import clean_id


def rule(value: str | None) -> str | None:
    if value is None:
        return None
    out = value[:-2] if value.endswith(".0") else value
    return None if out == "nan" else out


VALUES = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.na \n", max_size=8),
    st.sampled_from(["1.0", "1.0.0", ".0", "nan", "nan.0", "007", " 1.0 ", "7790000000011.0", "1.00"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=200))
def test_clean_id_follows_the_rule_and_is_idempotent_on_clean_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(clean_id("v"), clean_id(clean_id("v"))).collect()]
    for v, (once, twice) in zip(values, got):
        assert once == rule(v)
        assert twice == rule(rule(v))
        if once is not None and not once.endswith(".0"):
            assert twice == once
