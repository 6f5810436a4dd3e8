"""Column expressions used across the operators."""

from sellerlens.functions.dates import as_of_literal, month_of, whole_days_between
from sellerlens.functions.text import blank, empty_text, null_to_empty, strip, texts_to_empty

__all__ = [
    "as_of_literal",
    "blank",
    "empty_text",
    "month_of",
    "null_to_empty",
    "strip",
    "texts_to_empty",
    "whole_days_between",
]
