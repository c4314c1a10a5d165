"""Small text rules: blank markers, kind flags and error classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error-text prefixes of the exchange client, compared trimmed and lower case.
INVALID_SYMBOL_PREFIX = "apierror(code=-1121)"
RATE_LIMIT_PREFIX = "apierror(code=-1003)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def blank_as_null_text(c) -> Column:
    """An empty string becomes the four-letter text 'NULL'; null stays null."""
    c = _col(c)
    return F.when(c == "", F.lit("NULL")).otherwise(c)


def flag(transaction_type, when_zero: str, otherwise: str) -> Column:
    """Kind flag of a page: transaction type 0 -> first letter, anything else -> second."""
    return F.when(_col(transaction_type) == 0, F.lit(when_zero)).otherwise(F.lit(otherwise))


def normalised_error(c) -> Column:
    # trim() takes spaces only; texts also come with tabs and line breaks around them.
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def is_rate_limited(error) -> Column:
    return F.coalesce(normalised_error(error).startswith(RATE_LIMIT_PREFIX), F.lit(False))


def fetch_action(error) -> Column:
    """ok / skip (invalid symbol) / retry (rate limit) / abort (anything else)."""
    e = normalised_error(error)
    return (F.when(_col(error).isNull(), F.lit("ok"))
            .when(e.startswith(INVALID_SYMBOL_PREFIX), F.lit("skip"))
            .when(e.startswith(RATE_LIMIT_PREFIX), F.lit("retry"))
            .otherwise(F.lit("abort")))
