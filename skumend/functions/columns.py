"""Small column helpers: null-aware orderings, null-safe joins, key suffixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text appended to a repeated key, followed by the occurrence number minus one.
DUP_MARKER = "-dup-"


def asc_last(cols: Sequence[str]) -> list[Column]:
    """Ascending sort orders with NULL after every value (byte order = code point order)."""
    return [F.col(c).asc_nulls_last() for c in cols]


def null_last_struct(cols: Sequence[str]) -> Column:
    """A struct whose natural ordering is ``cols`` ascending with NULLs last.

    Each column is preceded by its is-NULL flag, so ``min``/``max`` over the
    struct pick the first/last row in that order inside a hash aggregate.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_null{i}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition where NULL matches NULL on every column."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def suffixed_key(key: Column, occurrence: Column, marker: str = DUP_MARKER) -> Column:
    """``key`` for the first occurrence, ``key + marker + (n - 1)`` for the n-th.

    A NULL key stays NULL.
    """
    return F.when(
        occurrence > 1, F.concat(key, F.lit(marker), (occurrence - 1).cast("string"))
    ).otherwise(key)
