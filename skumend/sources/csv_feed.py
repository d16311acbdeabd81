"""CSV feed files: reading, writing and validating raw records.

The feed dialect: comma separator, ``"`` quoting with ``""`` inside a quoted
field meaning one quote, quoted fields may hold commas and newlines, an
unquoted empty field is NULL, a quoted empty field ``""`` is the empty
string, and outer spaces belong to the value.  Files carry one header line
whose spelling varies, so fields bind by position to a fixed schema.

Spark's CSV defaults lose several of these distinctions (they read ``""`` as
NULL, split records at quoted newlines, cut fields at doubled quotes and
trim spaces on write), so the options below are always passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skumend.schemas import PRODUCT

# Reading: the header is skipped, a wrong field count fails the read, and an
# unquoted empty field is the only thing read as NULL (no real value is the
# NUL character alone, so "\u0000" never matches).
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writing: NULL becomes an unquoted empty field, the empty string ``""``.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType = PRODUCT, multiline: bool = True) -> DataFrame:
    """Read CSV feed files at ``path`` (a file, a folder or a glob) with ``schema``.

    Plain and gzip files (``.gz``) are read alike; the codec follows the file
    extension.  A missing path raises ``PATH_NOT_FOUND``; a record with the
    wrong number of fields fails the read when the rows are consumed.  With
    ``multiline`` a file is read by one task (a quoted newline could sit at
    any split point), so a large feed should arrive as many files.  Pass
    ``multiline=False`` only for uncompressed files known to hold no quoted
    newline: they then split into parallel ranges.
    """
    options = dict(READ_OPTIONS)
    options["multiLine"] = "true" if multiline else "false"
    return spark.read.schema(schema).options(**options).csv(path)


def csv_write(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as CSV files with a header line, optionally compressed (``"gzip"``).

    Fails if ``path`` exists, so a file set is never half replaced.
    """
    writer = df.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


# Reasons a raw record is rejected, in the order they are tested.
BLANK = "blank"
UNTERMINATED_QUOTE = "unterminated_quote"
FIELD_COUNT = "field_count"
NULL_SKU = "null_sku"


# A field that starts with a quote runs to the matching one (characters after it, up to the next
# comma, still belong to it); any other runs to the next comma and takes quotes literally.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}[^,]*+|(?!")[^,]*+)'


def record_problem(record: Column) -> Column:
    """Why a raw CSV record of ``(name, sku, description)`` must be rejected, or NULL when it is valid.

    The SKU is NULL when it is unquoted and empty.
    """
    return (
        F.when(F.coalesce(record, F.lit("")) == "", BLANK)
        .when(~record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), UNTERMINATED_QUOTE)
        .when(~record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{2}}\z"), FIELD_COUNT)
        .when(record.rlike(rf"\A{_FIELD},,"), NULL_SKU)
    )


# The same for whole files, where a line feed outside quotes ends a record.  An open quote runs to the end of the file.
_FILE_FIELD = r'(?:"(?:[^"]++|"")*+(?:"[^,\n]*+|\z)|[^,\n]*+)'
_FILE_RECORD = rf"(?!\z)({_FILE_FIELD}(?:,{_FILE_FIELD})*+)(?:\n|\z)"


def split_records(text: Column) -> Column:
    """The records of a CSV file's text, header first; a line feed at the end starts no further one."""
    return F.regexp_extract_all(text, F.lit(_FILE_RECORD), F.lit(1))


def bad_records(raw: DataFrame) -> DataFrame:
    """Data records (``record_no >= 1``) of raw files that must be rejected.

    ``raw`` holds ``delivery_id, record_no, record``; a record is judged on
    its own text.  Returns ``delivery_id, record_no, reason``.  Repeated
    copies of a record count once.
    """
    data = raw.where(F.col("record_no") >= 1).select("delivery_id", "record_no", "record").distinct()
    judged = data.withColumn("reason", record_problem(F.col("record")))
    return judged.where(F.col("reason").isNotNull()).select(
        "delivery_id", F.col("record_no").cast("int").alias("record_no"), "reason"
    )


def quarantine(raw: DataFrame, deliveries: DataFrame, bad: DataFrame | None = None) -> DataFrame:
    """Files rejected whole: one row per delivery with at least one bad record.

    Columns: ``delivery_id, file_name, first_bad_record, bad_records,
    data_records``.
    """
    bad = bad if bad is not None else bad_records(raw)
    per_bad = bad.groupBy("delivery_id").agg(
        F.min("record_no").cast("int").alias("first_bad_record"),
        F.count(F.lit(1)).cast("long").alias("bad_records"),
    )
    data = (
        raw.where(F.col("record_no") >= 1)
        .select("delivery_id", "record_no")
        .distinct()
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).cast("long").alias("data_records"))
    )
    names = deliveries.select("delivery_id", "file_name")
    return (
        per_bad.join(data, "delivery_id", "left")
        .join(names, "delivery_id", "left")
        .select(
            "delivery_id",
            "file_name",
            "first_bad_record",
            "bad_records",
            F.coalesce(F.col("data_records"), F.lit(0)).cast("long").alias("data_records"),
        )
    )


def delivery_of_file(df: DataFrame, column: str = "delivery_id") -> DataFrame:
    """Add ``column`` from a ``<column>=<value>`` folder in each row's file path.

    Landed files are laid out one folder per delivery, so a scan of the whole
    landing area can tell which delivery each record came from.
    """
    pattern = rf"/{column}=([0-9]+)/"
    return df.withColumn(column, F.regexp_extract(F.col("_metadata.file_path"), pattern, 1).cast("long"))


def changed_rows(read: dict[str, DataFrame], source: DataFrame) -> DataFrame:
    """Rows that a table of ``read`` holds more or less often than ``source``, by their digest, with a column for each table.

    Only SHA-256 digests are compared across tasks, so long texts are not moved.
    The length before each value keeps neighbouring values apart, and NULL has none.
    """

    def digests(df: DataFrame, label: str) -> DataFrame:
        values = [F.col(c).cast("string") for c in source.columns]
        marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
        counts = [F.lit(int(label == name) - int(label == "")).alias(name) for name in read]
        return df.select(F.unhex(F.sha2(F.concat(*marked), 256)).alias("digest"), *counts)

    sides = digests(source, "")
    for label, df in read.items():
        sides = sides.unionByName(digests(df, label))
    sums = sides.groupBy("digest").agg(*[F.sum(name).alias(name) for name in read])
    return sums.where(" or ".join(f"{name} != 0" for name in read))


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str, schema: StructType = PRODUCT) -> DataFrame:
    """Write ``df`` as plain and as gzip CSV under ``folder`` and read both back.

    Raises if the two reads differ from each other or from ``df`` (as
    multisets of rows); returns the rows read from the gzip files.  This
    proves the writer and reader options on text with quotes, commas,
    newlines, outer spaces, empty strings, NULLs and any Unicode.
    """
    base = folder.rstrip("/")
    source = df.select(*[f.name for f in schema.fields])
    csv_write(source, f"{base}/plain")
    csv_write(source, f"{base}/gzip", compression="gzip")
    plain = csv_scan(spark, f"{base}/plain", schema)
    packed = csv_scan(spark, f"{base}/gzip", schema)
    changed = changed_rows({"plain": plain, "gzip": packed}, source).first()
    if changed is not None:
        label = "plain" if changed["plain"] else "gzip"
        raise ValueError(f"the {label} CSV files do not read back as written")
    return packed
