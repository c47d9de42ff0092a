"""Delimited text: lines of prepared tab-separated exports and CSV/TSV readers.

A prepared export file starts with a header of 24 tab-separated names (a
blank name for the writer's row number, then the export columns with dotted
author fields); data lines carry the same 24 fields as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.schemas import FLAG_COLUMNS, FLAT_FIELDS, PREPARED_HEADER, flat_name

ARITY = len(PREPARED_HEADER)
_INTEGER = r"^[+-]?[0-9]+$"
#: Decimal numbers as exports write them.
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


# --- readers -------------------------------------------------------------------

def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) from text files; line_no is not known here and is null."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"))


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of prepared exports: a Parquet lines table, or raw text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    return scan_text(spark, path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = True) -> DataFrame:
    """CSV with a header; quoted fields may span lines and contain doubled quotes.

    Without a schema types are inferred, or all columns are text if ``infer`` is off."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", infer)
    return reader.csv(path)


def scan_tsv(spark: SparkSession, path: str, names: Sequence[str], header: bool = False,
             quoted: bool = False, schema: T.StructType | None = None) -> DataFrame:
    """Tab-separated parts named by position; ``quoted`` reads "..." fields."""
    reader = spark.read.option("sep", "\t").option("header", header)
    reader = reader.option("quote", '"').option("escape", '"') if quoted else reader.option("quote", "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path).toDF(*names)


# --- line parsing ----------------------------------------------------------------

def strip_trailing_cr(c) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "\r\\z", "")


def split_fields(c) -> Column:
    """Split on every tab, keeping empty fields (also trailing ones)."""
    return F.split(F.col(c) if isinstance(c, str) else c, "\t", -1)


def header_array() -> Column:
    return F.array(*[F.lit(n) for n in PREPARED_HEADER])


def unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them; doubled inner quotes become one."""
    wrapped = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(wrapped, inner).otherwise(field)


def typed_field(field: Column, dtype: T.DataType) -> Column:
    """Text to a typed value: unparsable numbers and unknown flags become null."""
    if isinstance(dtype, T.LongType):
        return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))
    if isinstance(dtype, T.DoubleType):
        return F.when(field.rlike(DECIMAL), field.try_cast("double"))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(field)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return field


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (split, trailing CR removed) and ``kind``: 'empty',
    'header', 'field_count' (not 24 fields) or 'data'."""
    with_fields = lines.withColumn("fields", split_fields(strip_trailing_cr("line")))
    kind = (F.when((F.size("fields") == 1) & (F.col("fields")[0] == ""), "empty")
            .when(F.col("fields") == header_array(), "header")
            .when(F.size("fields") != ARITY, "field_count")
            .otherwise("data"))
    return with_fields.withColumn("kind", kind)


def records_by_header(lines: DataFrame) -> DataFrame:
    """Typed records of the data lines, fields bound by header position."""
    data = classify_lines(lines).where(F.col("kind") == "data")
    data = data.select("file_name", "line_no", F.transform("fields", unquote).alias("_text"))
    types = dict(FLAT_FIELDS)
    cols = []
    for i, name in enumerate(PREPARED_HEADER):
        flat = flat_name(name)
        cols.append(typed_field(F.get("_text", F.lit(i)), types[flat]).cast(types[flat]).alias(flat))
    return data.select("file_name", "line_no", *cols)


def records_by_position(lines: DataFrame, positions: dict[str, tuple[int, T.DataType]]) -> DataFrame:
    """Typed columns taken at fixed offsets; lines too short for the highest
    offset are dropped (a line must reach every field it is read from)."""
    need = max(off for off, _ in positions.values()) + 1
    fields = split_fields(strip_trailing_cr("line"))
    rows = lines.withColumn("fields", fields).where(F.size("fields") >= need)
    return rows.select(*[typed_field(F.get("fields", F.lit(off)), t).cast(t).alias(name)
                         for name, (off, t) in positions.items()])


# Fields of a prepared line that must hold numbers (row number included).
NUMERIC_FIELDS = [flat_name(n) for n in PREPARED_HEADER
                  if isinstance(dict(FLAT_FIELDS)[flat_name(n)], (T.LongType, T.DoubleType))]


def line_reasons(lines: DataFrame) -> DataFrame:
    """Add ``reason``: empty, header, field_count, bad_flag, missing_value or ok."""
    classified = classify_lines(lines)
    index = {flat_name(n): i for i, n in enumerate(PREPARED_HEADER)}
    bad_flag = None
    for flag in FLAG_COLUMNS:
        f = F.get("fields", F.lit(index[flag]))
        cond = ~f.isin("True", "False")
        bad_flag = cond if bad_flag is None else bad_flag | cond
    missing = None
    for name in NUMERIC_FIELDS:
        cond = F.get("fields", F.lit(index[name])) == ""
        missing = cond if missing is None else missing | cond
    reason = (F.when(F.col("kind") != "data", F.col("kind"))
              .when(bad_flag, "bad_flag")
              .when(missing, "missing_value")
              .otherwise("ok"))
    return classified.withColumn("reason", reason)
