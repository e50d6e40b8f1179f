"""Missing-value tests and the stay-period bucket."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgeflow.schemas import LONG_TERM, MISSING_TOKENS, SHORT_TERM, SHORT_TERM_NIGHTS


def is_missing(c: Column) -> Column:
    """True when a raw text field is NULL or exactly one of the missing-value tokens."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_present(c: Column) -> Column:
    return ~is_missing(c)


def all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [is_present(F.col(c)) for c in cols])


def present_or_null(c: Column) -> Column:
    """The raw text, or NULL when it is missing; safe to cast afterwards."""
    return F.when(is_present(c), c)


def stay_period(nights: Column, threshold: int = SHORT_TERM_NIGHTS) -> Column:
    """'short-term' below ``threshold`` nights (negative included); otherwise, and for NULL, 'long-term'."""
    return F.when(nights < threshold, F.lit(SHORT_TERM)).otherwise(F.lit(LONG_TERM))
