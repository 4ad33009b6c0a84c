"""Column-level helpers: each returns a Column built from Spark's own functions."""

from tablewise.functions.columns import (
    array_item,
    composite_key,
    display_name,
    fixed_width,
    midpoint,
    split_item,
)
from tablewise.functions.text import TOKEN_SEPARATORS, tokens
from tablewise.functions.time import hour_start
from tablewise.functions.vectors import dense_values

__all__ = [
    "array_item",
    "composite_key",
    "display_name",
    "fixed_width",
    "midpoint",
    "split_item",
    "TOKEN_SEPARATORS",
    "tokens",
    "hour_start",
    "dense_values",
]
