"""Normal forms of buyer names and SKUs, as Arrow-batched pandas UDFs.

Spark has no Unicode normalisation function, so NFC and Unicode white-space
handling run in Python on whole Arrow batches.  Callers apply them to
distinct values only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _name_form(value: str | None) -> str | None:
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


def _sku_form(value: str | None) -> str | None:
    if value is None:
        return None
    return value.strip().upper()


@pandas_udf(StringType())
def buyer_name_form(values: pd.Series) -> pd.Series:
    """NFC, outer white space removed, inner runs made one space, lower-cased."""
    return values.map(_name_form)


@pandas_udf(StringType())
def sku_form(values: pd.Series) -> pd.Series:
    """Outer white space removed, upper-cased by the Unicode default rules."""
    return values.map(_sku_form)
