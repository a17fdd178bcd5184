"""Scalar column helpers, all built from Spark's JVM functions (no Python UDFs)."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators U+001C-U+001F,
# space, U+0085, no-break space U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and the ideographic space U+3000.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\f\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove Unicode white space from both ends, keeping inner spacing and case."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def round1(c) -> Column:
    """Round to one decimal with ties of ``x*10`` going to the even neighbour.

    ``F.round`` (half up) and ``F.bround`` (on the decimal value) both differ
    from binary floating point half-even rounding near ties; ``rint`` does not.
    """
    return F.rint(_col(c) * 10) / 10


def safe_div(num, den) -> Column:
    """``num / den``, null when the divisor is zero or null (ANSI-safe)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def max1(c) -> Column:
    """Aggregate: the largest non-null value, at least 1."""
    return F.greatest(F.coalesce(F.max(_col(c)).cast("double"), F.lit(1.0)), F.lit(1.0))


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, as two aligned strings."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()


def digits_to_long(c) -> Column:
    """Parse a string made only of decimal digits, in any script, to a long.

    Full-width or other-script digits count ("\uff11\uff12\uff13" is 123) and
    leading zeros are allowed.  Anything else, an empty string, or a value
    beyond the long range gives null.
    """
    s = _col(c)
    return F.when(
        s.rlike("^\\p{Nd}+$"),
        F.translate(s, _DIGITS_FROM, _DIGITS_TO).try_cast("bigint"),
    )
