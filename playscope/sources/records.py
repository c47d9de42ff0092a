"""Comma-separated records that run over several lines, read in parallel.

Whether a line begins inside a quoted field depends on everything before it in
its file. So every line is first seen as a step from one state (outside or
inside quotes) to another; steps add up over stretches of lines without regard
to what comes before. Stretches are added up side by side, then one row for each
stretch tells all of its lines where their records begin, and a file of any
size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playscope.session import scratch_path

#: Lines of a file that are added up together.
STRETCH = 1 << 16


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of text files, numbered from 1; only line feeds end a line.

    Large files are read in blocks by many tasks. The lines are kept in the
    shared scratch folder, because a line's number is worked out from the blocks
    that one reading saw.
    """
    kept = scratch_path(spark, "lines")
    (spark.read.option("lineSep", "\n").text(path)
     .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
             F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.parquet(kept))
    lines = spark.read.parquet(kept)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return (lines.join(blocks, ["file_name", "block"])
            .select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line"))


# States within a line: OPEN inside quotes, FREE where a quote would open a field or
# double the one just before it, PLAIN within an unquoted field, where quotes are text.
_FREE, _OPEN, _PLAIN = 0, 1, 2


def ends_inside(line: Column, inside: bool) -> Column:
    """Whether a line that begins inside or outside of quotes ends inside them."""
    pieces = F.split(line, '"', -1)

    def at_quote(state: Column, before: Column) -> Column:
        opens = before.endswith(",") | ((before == "") & (state == _FREE))
        return F.when(state == _OPEN, _FREE).when(opens, _OPEN).otherwise(_PLAIN)

    start = F.lit(_OPEN if inside else _FREE)
    return F.aggregate(F.slice(pieces, 1, F.size(pieces) - 1), start, at_quote) == _OPEN


def _state_before(rows: DataFrame, within: Sequence[str], order: str) -> DataFrame:
    """Add ``from_outside, from_inside``: the state before each row if its group begins outside or inside quotes.

    Rows step by ``outside_to, inside_to``. A step whose two results are equal
    forgets what was before; any other one keeps the state or turns it round.
    """
    before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum(F.when(F.col("outside_to") & ~F.col("inside_to"), 1).otherwise(0)).over(before), F.lit(0))
    known = F.when(F.col("outside_to") == F.col("inside_to"), F.struct(F.col("outside_to").alias("state"), "_turns"))
    rows = rows.withColumn("_turns", turns)  # up to the row, so also from a forgetting row on
    rows = rows.withColumn("_known", F.last(known, ignorenulls=True).over(before))

    def state(start: bool) -> Column:
        since = F.col("_turns") - F.coalesce(F.col("_known._turns"), F.lit(0))
        return F.coalesce(F.col("_known.state"), F.lit(start)) != (since % 2 == 1)

    return rows.withColumns({"from_outside": state(False), "from_inside": state(True)}).drop("_turns", "_known")


def _step(start: str, row: str = "") -> Column:
    """Where a row leads from the state ``start`` before it."""
    return F.when(F.col(start), F.col(f"{row}inside_to")).otherwise(F.col(f"{row}outside_to"))


def quoted_records(lines: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The records of ``file_name, line_no, line``: ``file_name, line_no`` of the first line, ``record, is_open``.

    A record ends with a line that ends outside quotes; one carriage return there
    is dropped, others are text. ``is_open`` marks a record whose quotes are still
    open at the end of its file. Lines are joined by line feeds.
    """
    stretches = F.floor(F.col("line_no") / stretch)
    text = F.coalesce("line", F.lit(""))
    steps = lines.select("file_name", "line_no", stretches.alias("stretch"), ends_inside(text, False).alias("outside_to"),
                         ends_inside(text, True).alias("inside_to"))
    steps = _state_before(steps, ["file_name", "stretch"], "line_no")
    first_line = {start: F.max(F.when(~F.col(start), F.col("line_no"))) for start in ("from_outside", "from_inside")}
    ends = (steps.groupBy("file_name", "stretch")
            .agg(F.max_by(_step("from_outside"), "line_no").alias("outside_to"), F.max_by(_step("from_inside"), "line_no").alias("inside_to"),
                 first_line["from_outside"].alias("first_outside"), first_line["from_inside"].alias("first_inside")))
    earlier = Window.partitionBy("file_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = (_state_before(ends, ["file_name"], "stretch")
              .withColumn("first", F.when(F.col("from_outside"), F.col("first_inside")).otherwise(F.col("first_outside")))
              .select("file_name", "stretch", F.col("from_outside").alias("begins_inside"), F.max("first").over(earlier).alias("carried")))

    so_far = Window.partitionBy("file_name", "stretch").orderBy("line_no")
    placed = _state_before(
        lines.select("file_name", "line_no", text.alias("line"), stretches.alias("stretch"),
                     ends_inside(text, False).alias("outside_to"), ends_inside(text, True).alias("inside_to"))
        .join(begins, ["file_name", "stretch"]), ["file_name", "stretch"], "line_no")
    placed = placed.withColumn("inside", F.when(F.col("begins_inside"), F.col("from_inside")).otherwise(F.col("from_outside")))
    first = F.coalesce(F.max(F.when(~F.col("inside"), F.col("line_no"))).over(so_far), F.col("carried"))
    parts = placed.select("file_name", first.alias("first"), F.struct("line_no", "line").alias("part"), _step("inside").alias("open"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("part")), lambda part: part["line"]), "\n")
    return (parts.groupBy("file_name", "first").agg(joined.alias("record"), F.max_by("open", "part").alias("is_open"))
            .select("file_name", F.col("first").alias("line_no"),
                    F.when(F.col("is_open"), F.col("record")).otherwise(F.regexp_replace("record", "\r\\z", "")).alias("record"), "is_open"))
