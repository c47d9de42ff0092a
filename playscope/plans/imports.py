"""Importing what crawlers and others deliver as text: raw review exports and word vector files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.schemas import AUTHOR_FIELDS, FLAT_FIELDS, PREPARED_HEADER, REVIEW_FIELDS, flat_name
from playscope.session import scratch_path
from playscope.sources import tables
from playscope.sources.delimited import DECIMAL, typed_field
from playscope.sources.records import file_lines, quoted_records

#: Names in the first line of a raw export: those of a prepared file without the row number.
EXPORT_HEADER = PREPARED_HEADER[1:]
#: Reasons for which a record is kept aside; headers and empty records are only counted.
BROKEN = ["field_count", "open_quote"]


def classified_records(lines: DataFrame) -> DataFrame:
    """Every record of raw export ``lines`` with its ``fields`` as text and the ``reason`` to drop it, null for good ones.

    Reasons are ``header``, ``empty``, ``field_count`` (not as many fields as
    the header) and ``open_quote`` (the file ends inside quotes).
    """
    names = [f"_{k}" for k in range(len(EXPORT_HEADER))]
    schema = ", ".join(f"{name} string" for name in [*names, "_other"])
    options = {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_other", "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"}
    parsed = quoted_records(lines).withColumn("_parsed", F.from_csv("record", schema, options))
    fields = F.array(*[F.coalesce(F.col("_parsed")[name], F.lit("")) for name in names])
    reason = (F.when(F.col("is_open"), "open_quote").when(F.col("record") == "", "empty")
              .when(F.col("_parsed._other").isNotNull(), "field_count")
              .when(F.col("fields") == F.array(*map(F.lit, EXPORT_HEADER)), "header"))
    return parsed.withColumn("fields", fields).withColumn("reason", reason).drop("_parsed", "is_open")


def typed_records(records: DataFrame) -> DataFrame:
    """The good ones of ``classified_records`` with typed columns; empty fields are null."""
    types = dict(FLAT_FIELDS)
    columns = []
    for k, name in enumerate(map(flat_name, EXPORT_HEADER)):
        field = F.nullif(F.col("fields")[k], F.lit(""))
        columns.append(typed_field(field, types[name]).cast(types[name]).alias(name))
    return records.where("reason is null").select("file_name", "line_no", *columns)


def as_reviews(records: DataFrame) -> DataFrame:
    """Typed records in the form of the review export, with the reviewer as a struct."""
    author = F.struct(*[F.col(f"author_{name}").alias(name) for name, _ in AUTHOR_FIELDS])
    return records.select(*[name for name, _ in REVIEW_FIELDS], author.alias("author"))


def import_reviews(spark: SparkSession, lines: DataFrame, out_path: str, broken_path: str) -> dict[str, int]:
    """Write the typed records of raw export lines, and the broken ones with file, first line, text and reason.

    Returns the number of records written and of those dropped, by reason.
    Fails if an output exists.
    """
    path = scratch_path(spark, "records")
    classified_records(lines).write.parquet(path)
    records = spark.read.parquet(path)  # so that records are put together once
    typed_records(records).write.parquet(out_path)
    (records.where(F.col("reason").isin(BROKEN)).select("file_name", "line_no", F.col("record").alias("text"), "reason")
     .write.parquet(broken_path))
    counts = {"imported": 0, "header": 0, "empty": 0, **dict.fromkeys(BROKEN, 0)}
    return counts | {row["reason"] or "imported": row["count"] for row in records.groupBy("reason").count().collect()}


def scan_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of raw exports: a Parquet lines table, or the text files themselves."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    return file_lines(spark, path)


# --- word vectors --------------------------------------------------------------------

def scan_vector_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a word vector file: a Parquet table of its lines, or the text file itself."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line_no", "line")
    return file_lines(spark, path).select("line_no", "line")


def vector_entries(lines: DataFrame) -> DataFrame:
    """Each line of a word vector file after the first: ``line_no, word, vector``, both null where the line is broken.

    The first line holds the number of lines and the dimension; without it the
    job fails.
    """
    first = lines.where("line_no = 1").select("line").first()
    sizes = (first and first["line"] or "").rstrip(" ").split(" ")
    if len(sizes) != 2 or not all(size.isascii() and size.isdigit() for size in sizes) or int(sizes[1]) < 1:
        raise ValueError("the first line must hold the number of lines and the dimension")
    parts = F.split(F.rtrim("line"), " ", -1)
    numbers = F.transform(F.slice(parts, 2, int(sizes[1])), lambda number: F.when(number.rlike(DECIMAL), number.try_cast("float")))
    valid = (F.size(parts) == int(sizes[1]) + 1) & (parts[0] != "") & ~F.exists(numbers, lambda number: number.isNull())
    return lines.where("line_no > 1").select("line_no", F.when(valid, parts[0]).alias("word"), F.when(valid, numbers).alias("vector"))


def first_vectors(entries: DataFrame) -> DataFrame:
    """``word, vector`` of valid entries; of several with the same word, the first."""
    return (entries.where("word is not null").groupBy("word").agg(F.min_by("vector", "line_no").alias("vector")))


def import_vectors(lines: DataFrame, out_path: str) -> dict[str, int]:
    """Write the vectors of a word vector file as a table; report words, broken lines and repeated words."""
    entries = vector_entries(lines)
    first_vectors(entries).write.parquet(out_path)
    words = lines.sparkSession.read.parquet(out_path).count()
    valid, broken = entries.agg(F.count("word"), F.count_if(F.col("word").isNull())).first()
    return {"words": words, "broken_lines": broken, "repeated_words": valid - words}


def import_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word vectors of the text file."""
    return first_vectors(vector_entries(tables.read_table(spark, data_dir, "vector_lines")))


def import_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed records of the raw export."""
    return typed_records(classified_records(tables.read_table(spark, data_dir, "export_lines")))
