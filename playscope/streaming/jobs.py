"""The streaming jobs: ingest, latest records, game statistics, windowed
counts, the incrementally published table with its cluster report, and live
cluster labels.

Each ``run_*`` function starts a query over a review stream, processes all
available input and stops (or, given a ``trigger``, keeps running and
returns the query); a rerun with the same checkpoint resumes after the last
committed batch. Each ``*_result`` function reads what the job wrote.
Outputs live under ``out``:

    <out>/<table>/batch_id=<n>   rows a batch added (replaced on replay)
    <out>/current/...            the current record of every review (see keyed)
    <out>/progress/batch_id=<n>  written last: the batch is complete
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.functions.scores import review_score, round_half_away
from playscope.functions.text import blank_separators, blank_tabs, embedding_tokens
from playscope.operators.clustering import nearest_centre
from playscope.operators.embedding import mean_embeddings
from playscope.operators.joins import join_group_table
from playscope.operators.ranking import running_max_before, smallest_key_cutoff, top_n
from playscope.operators.records import CURRENT_ORDER, latest_records, review_labels
from playscope.plans.publish import PUBLISH_LIMIT, PUBLISHED_COLUMNS
from playscope.plans.reports import cluster_avg_score_report
from playscope.schemas import REVIEW_SCHEMA
from playscope.streaming.logs import (batch_path, latest_committed, mark_committed, read_log,
                                      run_available, write_batch)
from playscope.streaming.keyed import PARTS, merge_latest, read_current

# A record is late when its update time is this far below the greatest update
# time among records exported before it (seven days, in seconds).
LATENESS_SECONDS = 7 * 24 * 3600


def _root(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def _complete(spark, out, name, schema):
    """The rows that complete batches wrote; those of a batch that was stopped half-way are left out."""
    last = latest_committed(spark, _root(out, "progress"), 1 << 62)
    return read_log(spark, _root(out, name), schema, before=0 if last is None else last + 1)


def _previous_state(spark, out, batch_id, schema):
    prev = latest_committed(spark, _root(out, "progress"), batch_id)
    if prev is None:
        return None, None
    row = spark.read.schema(schema).parquet(batch_path(_root(out, "state"), prev)).first()
    return prev, row


def _greatest(*values):
    """The greatest value that isn't None, or None: an empty batch leaves a mark as it was."""
    return max((v for v in values if v is not None), default=None)


def _store(df: DataFrame, stored: list[DataFrame]) -> int:
    """Keep ``df`` until the batch ends; returns its rows. Joins then know its size and send a small one to all tasks."""
    stored.append(df.persist())
    return df.count()


def _unseen(batch: DataFrame, prev, landed: list[DataFrame], stored: list[DataFrame]) -> DataFrame:
    """One row for each source row that no earlier batch brought.

    Copies are rare: their keys are found in the source_row column alone, and
    only rows with these keys are grouped; all others stay where they were
    read. Rows above the greatest source row so far are new. Only those at or
    below it are looked up in what has landed from the lowest of them on, so a
    record that comes late is kept and others cost nothing. What is added to
    ``stored`` can be released once the rows are written.
    """
    key, rows = "source_row", batch
    copied = batch.groupBy(key).count().where("count > 1").select(key)
    if _store(copied, stored):
        copies = join_group_table(batch, copied, key, "left_semi", null_safe=True).dropDuplicates([key])
        stored.append(copies.persist())
        rows = join_group_table(batch, copied, key, "left_anti", null_safe=True).unionByName(copies)
    mark = prev and prev["max_source_row"]
    lowest = None if mark is None else batch.agg(F.min(key)).first()[0]
    if lowest is None or lowest > mark:
        return rows
    behind = F.col(key).between(lowest, mark)
    late = batch.where(behind).select(key).distinct()
    _store(late, stored)
    logs = reduce(DataFrame.unionByName, [log.where(behind).select(key) for log in landed])
    seen = join_group_table(logs, late, key, "left_semi")
    return join_group_table(rows, seen, key, "left_anti") if _store(seen, stored) else rows


# --- ingest -----------------------------------------------------------------------------

_INGEST_STATE = T.StructType([T.StructField("max_source_row", T.LongType()),
                              T.StructField("copies_removed", T.LongType())])


def _status():
    return (F.when(F.col("review_id").isNull(), "null_review_id")
            .when(F.col("author.playtime_forever").isNull(), "missing_playtime")
            .otherwise("valid"))


def run_ingest(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Land each record once: valid ones in ``valid``, others in ``quarantine``
    with their reason. Copies of a source row collapse, also across batches."""
    def land(batch, batch_id):
        spark = batch.sparkSession
        _, prev = _previous_state(spark, out, batch_id, _INGEST_STATE)
        landed = [read_log(spark, _root(out, name), REVIEW_SCHEMA, before=batch_id) for name in ("valid", "quarantine")]
        rows = _unseen(batch, prev, landed, stored := []).withColumn("status", _status())
        write_batch(rows.where(F.col("status") == "valid").drop("status"), _root(out, "valid"), batch_id)
        write_batch(rows.where(F.col("status") != "valid").withColumnRenamed("status", "reason"),
                    _root(out, "quarantine"), batch_id)
        for df in stored:
            df.unpersist()
        stats = batch.agg(F.max("source_row").alias("m"), F.count(F.lit(1)).alias("n")).first()
        kept = spark.read.schema(REVIEW_SCHEMA).parquet(
            *[batch_path(_root(out, name), batch_id) for name in ("valid", "quarantine")]).count()
        top = _greatest(stats["m"], prev and prev["max_source_row"])
        write_batch(spark.createDataFrame([(top, stats["n"] - kept)], _INGEST_STATE),
                    _root(out, "state"), batch_id)
        mark_committed(spark, _root(out, "progress"), batch_id)

    return run_available(stream.writeStream.foreachBatch(land), checkpoint, trigger)


def ingest_result(spark: SparkSession, out: str) -> DataFrame:
    valid = _complete(spark, out, "valid", REVIEW_SCHEMA)
    bad = _complete(spark, out, "quarantine",
                    T.StructType(list(REVIEW_SCHEMA.fields) + [T.StructField("reason", T.StringType())]))
    return (valid.select("source_row", "review_id", "app_id", F.lit("valid").alias("status"))
            .unionByName(bad.select("source_row", "review_id", "app_id", F.col("reason").alias("status"))))


def ingest_status_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows landed per status."""
    return ingest_result(spark, out).groupBy("status").count()


# --- latest records ---------------------------------------------------------------------

def run_latest_reviews(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, parts: int = PARTS):
    """Merge the records of every batch into ``current``, which holds the latest
    of each review and the number of its records so far (``n_records``)."""
    def upsert(batch, batch_id):
        prev = latest_committed(batch.sparkSession, _root(out, "progress"), batch_id)
        merge_latest(batch, _root(out, "current"), batch_id, prev, "review_id", CURRENT_ORDER, parts=parts, count_as="n_records")
        mark_committed(batch.sparkSession, _root(out, "progress"), batch_id)

    return run_available(stream.writeStream.foreachBatch(upsert), checkpoint, trigger)


def latest_reviews_result(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType(list(REVIEW_SCHEMA.fields) + [T.StructField("n_records", T.LongType())])
    return read_current(spark, _root(out, "current"), latest_committed(spark, _root(out, "progress"), 1 << 62), schema)


# --- per-game score statistics ------------------------------------------------------------

_DELTAS = T.StructType([T.StructField("app_id", T.LongType()),
                        T.StructField("review_score", T.DoubleType()),
                        T.StructField("c", T.LongType())])
_STATS = T.StructType([T.StructField("app_id", T.LongType()), T.StructField("n", T.LongType()),
                       T.StructField("exact_sum", T.DecimalType(38, 9)),
                       T.StructField("max_score", T.DoubleType())])


def _score_deltas(changes: DataFrame) -> DataFrame:
    """+1 for the score of every new version, -1 for that of the version it replaces."""
    added = F.struct("app_id", "review_score", F.lit(1).cast("bigint").alias("c"))
    removed = F.struct("replaced.app_id", "replaced.review_score", F.lit(-1).cast("bigint").alias("c"))
    return changes.select(F.inline(F.array(added, removed))).where(F.col("review_score").isNotNull())


def _dec(c, precision=30):
    return F.col(c).cast(f"decimal({precision},9)") if isinstance(c, str) else c.cast(
        f"decimal({precision},9)")


def _advance_stats(spark, out, batch_id, deltas, prev):
    """Per-game n, exact score sum and max after this batch (``prev`` is the
    last committed batch, or None).

    Count and sum are additive, so the previous snapshot (one row per game)
    plus this batch's deltas gives them. A maximum can only fall when a score
    at least as high as it is retracted; only for those games is the maximum
    recomputed, from the delta log (an append-only score histogram).
    """
    deltas_root = _root(out, "deltas")
    batch = (deltas.groupBy("app_id", "review_score").agg(F.sum("c").alias("c"))
             .where(F.col("c") != 0))
    write_batch(batch, deltas_root, batch_id)
    batch = spark.read.schema(_DELTAS).parquet(batch_path(deltas_root, batch_id))
    per_game = batch.groupBy("app_id").agg(
        F.sum("c").alias("_dn"),
        F.sum(_dec("review_score", 24) * F.col("c").cast("decimal(10,0)")).alias("_dsum"),
        F.max(F.when(F.col("c") > 0, F.col("review_score"))).alias("_added"),
        F.max(F.when(F.col("c") < 0, F.col("review_score"))).alias("_removed"))
    base = (spark.createDataFrame([], _STATS) if prev is None else
            spark.read.schema(_STATS).parquet(batch_path(_root(out, "stats"), prev)))
    merged = base.join(per_game, "app_id", "full").select(
        "app_id",
        (F.coalesce("n", F.lit(0)) + F.coalesce("_dn", F.lit(0))).alias("n"),
        (F.coalesce(_dec("exact_sum"), F.lit(0).cast("decimal(30,9)"))
         + F.coalesce(_dec("_dsum"), F.lit(0).cast("decimal(30,9)"))).cast("decimal(38,9)")
        .alias("exact_sum"),
        F.greatest("max_score", "_added").alias("_max"),
        (F.col("_removed").isNotNull() & F.col("max_score").isNotNull()
         & (F.col("_removed") >= F.col("max_score"))).alias("_stale"))
    merged = merged.where(F.col("n") > 0).persist()
    stale = merged.where("_stale").select("app_id")
    if stale.limit(1).count():
        log = read_log(spark, deltas_root, _DELTAS).where(F.col("batch_id") <= batch_id)
        exact_max = (join_group_table(log, stale, "app_id")
                     .groupBy("app_id", "review_score").agg(F.sum("c").alias("c"))
                     .where(F.col("c") > 0)
                     .groupBy("app_id").agg(F.max("review_score").alias("_fixed")))
        merged = join_group_table(merged, exact_max, "app_id", how="left").withColumn(
            "_max", F.when(F.col("_stale"), F.col("_fixed")).otherwise(F.col("_max")))
    write_batch(merged.select("app_id", "n", "exact_sum", F.col("_max").alias("max_score")),
                _root(out, "stats"), batch_id)
    merged.unpersist()
    return spark.read.schema(_STATS).parquet(batch_path(_root(out, "stats"), batch_id))


def _game_stats_columns(stats: DataFrame) -> DataFrame:
    exact_avg = F.col("exact_sum") / F.col("n").cast("decimal(20,0)")
    return stats.select("app_id", "n", F.col("exact_sum").cast("double").alias("score_sum"),
                        exact_avg.cast("double").alias("avg_score"), "max_score")


def _scored(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("review_id").isNotNull()).select(
        "review_id", *CURRENT_ORDER, "app_id",
        F.when(F.col("author.playtime_forever").isNotNull(),
               review_score("recommended", F.col("author.playtime_forever"), "votes_helpful"))
        .alias("review_score"))


def run_game_score_stats(stream: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None, parts: int = PARTS):
    """Per-game statistics of the current scored records. Edits retract the
    replaced version; after each batch the statistics of the games it touched
    are written to ``updates``."""
    def apply(batch, batch_id):
        spark = batch.sparkSession
        prev = latest_committed(spark, _root(out, "progress"), batch_id)
        changes = merge_latest(batch, _root(out, "current"), batch_id, prev, "review_id", CURRENT_ORDER, ["app_id", "review_score"], parts)
        deltas = _score_deltas(changes)
        stats = _advance_stats(spark, out, batch_id, deltas, prev)
        touched = deltas.select("app_id").distinct()
        write_batch(_game_stats_columns(stats.join(touched, "app_id")), _root(out, "updates"), batch_id)
        mark_committed(spark, _root(out, "progress"), batch_id)

    return run_available(_scored(stream).writeStream.foreachBatch(apply), checkpoint, trigger)


def game_score_stats_result(spark: SparkSession, out: str) -> DataFrame:
    last = latest_committed(spark, _root(out, "progress"), 1 << 62)
    if last is None:
        return spark.createDataFrame([], "app_id bigint, n bigint, score_sum double, "
                                         "avg_score double, max_score double")
    return _game_stats_columns(spark.read.schema(_STATS).parquet(batch_path(_root(out, "stats"), last)))


# --- windowed counts ----------------------------------------------------------------------

_WINDOW_STATE = T.StructType([T.StructField("max_source_row", T.LongType()),
                              T.StructField("max_time", T.LongType())])
_SEEN = T.StructType([T.StructField("source_row", T.LongType())])
_COUNTS = T.StructType([T.StructField("app_id", T.LongType()), T.StructField("day", T.DateType()),
                        T.StructField("n", T.LongType())])


def _day(ts):
    return F.date_from_unix_date(F.floor(F.col(ts) / F.lit(86400)).cast("int"))


def run_windowed_counts(stream: DataFrame, out: str, checkpoint: str,
                        lateness: int = LATENESS_SECONDS, trigger: dict | None = None):
    """Count records per game and UTC day of last update. A record is late,
    and goes to ``late`` instead, when its update time is more than
    ``lateness`` seconds below the greatest update time of the records
    exported before it. A day is final (``final``) once it ends ``lateness``
    seconds before the greatest update time seen."""
    def count(batch, batch_id):
        spark = batch.sparkSession
        last, prev = _previous_state(spark, out, batch_id, _WINDOW_STATE)
        rows = batch.select("source_row", "app_id", "timestamp_updated")
        rows = _unseen(rows, prev, [read_log(spark, _root(out, "seen"), _SEEN, before=batch_id)], stored := [])
        seen = None if prev is None else prev["max_time"]
        ranked = running_max_before(rows, "source_row", "timestamp_updated", "_before")
        before = F.greatest(F.col("_before"), F.lit(seen).cast("bigint"))
        flagged = ranked.withColumn("late", F.coalesce(
            F.col("timestamp_updated") < before - F.lit(lateness), F.lit(False))).persist()
        counts = (flagged.where(~F.col("late")).groupBy("app_id", _day("timestamp_updated").alias("day"))
                  .agg(F.count(F.lit(1)).alias("n")))
        write_batch(counts, _root(out, "counts"), batch_id)
        write_batch(flagged.where(F.col("late")).select(
            "source_row", "app_id", "timestamp_updated", before.alias("greatest_before")),
            _root(out, "late"), batch_id)
        top = batch.agg(F.max("source_row").alias("r"), F.max("timestamp_updated").alias("t")).first()
        write_batch(flagged.select("source_row"), _root(out, "seen"), batch_id)
        max_row = _greatest(top["r"], prev and prev["max_source_row"])
        max_time = _greatest(top["t"], seen)
        write_batch(spark.createDataFrame([(max_row, max_time)], _WINDOW_STATE), _root(out, "state"), batch_id)
        # Days ending at or before the horizon can no longer receive records; the others are carried on.
        horizon_day = None if max_time is None else (max_time - lateness) // 86400
        days = spark.read.schema(_COUNTS).parquet(batch_path(_root(out, "counts"), batch_id))
        if last is not None:
            days = days.union(spark.read.schema(_COUNTS).parquet(batch_path(_root(out, "open"), last)))
        days = days.groupBy("app_id", "day").agg(F.sum("n").alias("n")).persist()
        is_final = F.coalesce(F.unix_date("day") < F.lit(horizon_day), F.lit(False))
        write_batch(days.where(is_final), _root(out, "final"), batch_id)
        write_batch(days.where(~is_final), _root(out, "open"), batch_id)
        for df in (days, flagged, *stored):
            df.unpersist()
        mark_committed(spark, _root(out, "progress"), batch_id)

    return run_available(stream.writeStream.foreachBatch(count), checkpoint, trigger)


def windowed_counts_result(spark: SparkSession, out: str) -> DataFrame:
    counts = _complete(spark, out, "counts", _COUNTS)
    return counts.groupBy("app_id", "day").agg(F.sum("n").alias("n"))


# --- incrementally published table ----------------------------------------------------------

_CURRENT = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("review_text", T.StringType()),
    T.StructField("app_id", T.LongType()), T.StructField("review_score", T.DoubleType()),
    T.StructField("cluster_id", T.IntegerType())])
_PUBLISH_STATE = T.StructType([T.StructField("limit", T.LongType())])
_CLUSTERS = T.StructType([T.StructField("cluster_id", T.IntegerType()), T.StructField("n", T.LongType()),
                          T.StructField("exact_sum", T.DecimalType(38, 9))])
_REPORT = "cluster_id int, doc_count bigint, avg_score double, rank int"


def _publishable(stream: DataFrame, language: str) -> DataFrame:
    eligible = stream.where((F.col("language") == language) & F.col("review_id").isNotNull()
                            & F.col("author.playtime_forever").isNotNull())
    return eligible.select("review_id", *CURRENT_ORDER, "app_id", "review",
                           review_score("recommended", F.col("author.playtime_forever"),
                                        "votes_helpful").alias("review_score"))


def _advance_clusters(spark, out, batch_id, changes, prev):
    """Published reviews and their exact score sum per cluster after this batch."""
    def entry(score, sign):
        exact = (_dec(round_half_away(score), 24) * F.lit(sign).cast("decimal(2,0)")).cast("decimal(38,9)")
        return F.struct("cluster_id", F.lit(sign).cast("bigint").alias("n"), exact.alias("exact_sum"))

    entries = changes.where(F.col("cluster_id").isNotNull()).select(
        F.inline(F.array(entry("review_score", 1), F.when(F.col("replaced").isNotNull(), entry("replaced.review_score", -1)))))
    if prev is not None:
        entries = entries.union(spark.read.schema(_CLUSTERS).parquet(batch_path(_root(out, "clusters"), prev)))
    totals = (entries.where("n is not null").groupBy("cluster_id")
              .agg(F.sum("n").alias("n"), F.sum("exact_sum").cast("decimal(38,9)").alias("exact_sum")))
    write_batch(totals, _root(out, "clusters"), batch_id)
    return spark.read.schema(_CLUSTERS).parquet(batch_path(_root(out, "clusters"), batch_id))


def run_publish(stream: DataFrame, assignments: DataFrame, out: str, checkpoint: str,
                limit: int | None = PUBLISH_LIMIT, language: str = "english",
                report: bool = False, trigger: dict | None = None, parts: int = PARTS):
    """Keep the published table equal to a full publish over every record seen.

    Per batch: new and edited scored reviews are merged into ``current``, of
    which only the parts that hold them are read and rewritten, and the
    statistics of every game they touch are refreshed (exact decimal sums and
    counts, maxima from the score log). Statistics change for many reviews at
    once, so they stay in a table of their own and are joined on reading, where
    the ``limit`` (None keeps all) applies as well. With ``report`` the cluster
    score report is written to ``report`` after every batch.
    """
    labels = review_labels(assignments)

    def apply(batch, batch_id):
        spark = batch.sparkSession
        prev = latest_committed(spark, _root(out, "progress"), batch_id)
        labelled = latest_records(batch, "review_id", CURRENT_ORDER).join(labels, "review_id", "left").select(
            "review_id", *CURRENT_ORDER, "app_id", "review_score", F.col("cluster_id").cast("int").alias("cluster_id"),
            F.when(F.col("cluster_id").isNotNull(), blank_tabs("review")).alias("review_text"))
        changes = merge_latest(labelled, _root(out, "current"), batch_id, prev, "review_id", CURRENT_ORDER,
                               ["app_id", "review_score"], parts)
        _advance_stats(spark, out, batch_id, _score_deltas(changes), prev)
        write_batch(spark.createDataFrame([(limit,)], _PUBLISH_STATE), _root(out, "state"), batch_id)
        if report:
            clusters = _advance_clusters(spark, out, batch_id, changes, prev)
            ranked = top_n(clusters.where("n > 0"), [F.col("n").desc(), F.col("cluster_id")], 10)
            avg = F.col("exact_sum") / F.col("n").cast("decimal(20,0)")
            rows = ranked.select("cluster_id", F.col("n").alias("doc_count"), avg.cast("double").alias("avg_score"),
                                 F.col("rank").cast("int").alias("rank"))
            if limit is not None and (clusters.agg(F.sum("n")).first()[0] or 0) > limit:
                rows = cluster_avg_score_report(_published(spark, out, batch_id))  # totals cover reviews beyond the limit
            write_batch(rows, _root(out, "report"), batch_id)
        mark_committed(spark, _root(out, "progress"), batch_id)

    return run_available(_publishable(stream, language).writeStream.foreachBatch(apply), checkpoint, trigger)


def _published(spark: SparkSession, out: str, batch_id: int | None) -> DataFrame:
    rows = read_current(spark, _root(out, "current"), batch_id, _CURRENT).where(F.col("cluster_id").isNotNull())
    if batch_id is None:
        stats = spark.createDataFrame([], _STATS)
    else:
        stats = spark.read.schema(_STATS).parquet(batch_path(_root(out, "stats"), batch_id))
        limit = spark.read.schema(_PUBLISH_STATE).parquet(batch_path(_root(out, "state"), batch_id)).first()["limit"]
        cutoff = None if limit is None else smallest_key_cutoff(rows, "review_id", limit)
        if cutoff is not None:
            rows = rows.where(F.col("review_id") <= F.lit(cutoff))
    avg = F.col("exact_sum") / F.col("n").cast("decimal(20,0)")
    stats = stats.select("app_id", F.round(avg, 3).cast("double").alias("app_avg_score"),
                         round_half_away("max_score").alias("app_max_score"), F.col("n").alias("total_reviews"))
    return (join_group_table(rows, stats, "app_id")
            .withColumn("review_score", round_half_away("review_score")).select(*PUBLISHED_COLUMNS))


def published_result(spark: SparkSession, out: str) -> DataFrame:
    """The published table after the last complete batch."""
    return _published(spark, out, latest_committed(spark, _root(out, "progress"), 1 << 62))


def cluster_report_result(spark: SparkSession, out: str) -> DataFrame:
    last = latest_committed(spark, _root(out, "progress"), 1 << 62)
    if last is None:
        return spark.createDataFrame([], _REPORT)
    return spark.read.schema(_REPORT).parquet(batch_path(_root(out, "report"), last))


# --- live cluster labels ------------------------------------------------------------------

_LABELS = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("timestamp_updated", T.LongType()),
    T.StructField("source_row", T.LongType()), T.StructField("old_cluster_id", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()), T.StructField("distance", T.DoubleType())])


def run_assign_clusters(stream: DataFrame, centres, vectors: DataFrame, dim: int,
                        assignments: DataFrame, out: str, checkpoint: str,
                        language: str = "english", trigger: dict | None = None):
    """Label each streamed English, recommended review with the nearest of the
    fixed ``centres`` [(cluster_id, vector)] and record it under ``labels``;
    the current label of a review is that of its latest record."""
    labels = review_labels(assignments).withColumnRenamed("cluster_id", "old_cluster_id")
    best = nearest_centre("features", centres)

    def label(batch, batch_id):
        rows = (batch.where((F.col("language") == language) & F.col("recommended")
                            & F.col("review_id").isNotNull())
                .select("source_row", "review_id", "timestamp_updated", "review")
                .dropDuplicates(["source_row"])
                .withColumn("tokens", embedding_tokens(blank_separators("review"))).drop("review"))
        emb = mean_embeddings(rows, ["source_row", "review_id", "timestamp_updated"], "tokens",
                              vectors, dim)
        out_rows = (emb.join(labels, "review_id", "left")
                    .select("review_id", "timestamp_updated", "source_row",
                            F.col("old_cluster_id").cast("int"),
                            best["cluster_id"].alias("cluster_id"), best["distance"].alias("distance")))
        write_batch(out_rows, _root(out, "labels"), batch_id)
        mark_committed(batch.sparkSession, _root(out, "progress"), batch_id)

    return run_available(stream.writeStream.foreachBatch(label), checkpoint, trigger)


def assign_clusters_result(spark: SparkSession, out: str) -> DataFrame:
    labelled = _complete(spark, out, "labels", _LABELS)
    latest = latest_records(labelled, "review_id", CURRENT_ORDER,
                            columns=["old_cluster_id", "cluster_id", "distance"])
    return latest.select("review_id", "old_cluster_id", "cluster_id", "distance")
