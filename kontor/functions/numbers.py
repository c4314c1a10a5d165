"""Numbers that arrive as text.

The exchange writes amounts as decimal text.  A value is accepted only when
it is plain decimal text: optional sign, digits with an optional fraction,
optional exponent.  Empty text, 'NaN', '-', '1,5' and null are rejected;
Spark's own cast would turn 'NaN' into a number, so validity is decided by
the pattern and only accepted text is cast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: sign, digits, fraction, exponent; no line break after them.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number, false otherwise (never null)."""
    c = _col(c)
    return F.coalesce(c.rlike(PLAIN_DECIMAL), F.lit(False))


def all_plain_decimal(cols) -> Column:
    return reduce(lambda a, b: a & b, [is_plain_decimal(c) for c in cols])


def parse_double(c: Column | str) -> Column:
    """The number as double, null when the text is not plain decimal."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def parse_decimal(c: Column | str, precision: int = 38, scale: int = 12) -> Column:
    """Exact decimal value (for running sums that must not drift)."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast(f"decimal({precision},{scale})"))


def number_or_zero(c: Column | str) -> Column:
    """Balances: unparsable or null counts as zero."""
    return F.coalesce(parse_double(c), F.lit(0.0))


def all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [_col(c).isNotNull() for c in cols])
