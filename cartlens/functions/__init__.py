"""Column expressions shared by the operators."""

from cartlens.functions.scalars import (
    WHITESPACE_CLASS, digits_to_long, max1, round1, safe_div, strip_text,
)

__all__ = ["WHITESPACE_CLASS", "digits_to_long", "max1", "round1", "safe_div", "strip_text"]
