"""Reading numbers written as text.

Spark's own string-to-double cast also accepts Java suffixes such as ``1.5d``
and treats leading and trailing blanks unevenly, so text is first trimmed and
checked against a plain decimal pattern; only matching text is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The same, or Infinity / not-a-number as the capture tool and most writers spell them.
NUMBER_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$"
NAN_PATTERN = r"(?i)^\s*[+-]?nan\s*$"
# White space trimmed from numbers: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(col: Column) -> Column:
    """Remove white space at both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def read_decimal(col: Column, *, allow_special: bool = True) -> Column:
    """Text as double when it reads as a decimal number, else NULL.

    With ``allow_special`` Infinity and NaN are read as those values.
    """
    text = trim_space(col)
    return F.when(text.rlike(NUMBER_PATTERN if allow_special else DECIMAL_PATTERN), text.try_cast("double"))


def is_nan_text(col: Column) -> Column:
    """True for text that spells the number NaN, in any case, blanks allowed."""
    return F.coalesce(col.rlike(NAN_PATTERN), F.lit(False))
