"""Column expressions shared by the loaders and the queries."""

from gondola.functions.ids import clean_id, clean_ids
from gondola.functions.prices import parse_price, price_problem, is_valid_price
from gondola.functions.text import (
    fold_description,
    like_contains_pattern,
    like_contains_pattern_col,
    normalise_header_name,
    split_header,
    strip_text,
    strip_text_col,
)

__all__ = [
    "clean_id",
    "clean_ids",
    "parse_price",
    "price_problem",
    "is_valid_price",
    "fold_description",
    "like_contains_pattern",
    "like_contains_pattern_col",
    "normalise_header_name",
    "split_header",
    "strip_text",
    "strip_text_col",
]
