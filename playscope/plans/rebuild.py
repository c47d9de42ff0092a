"""The whole way from raw text to the serving table and its reports, each stage reading what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playscope.operators.embedding import vector_dimension
from playscope.operators.records import latest_records
from playscope.plans.clustering import fitted_clusters, run_quality, written_points
from playscope.plans.imports import as_reviews, import_reviews, import_vectors
from playscope.plans.lines import SCORE_INPUTS, missing_any, parse_lines, score_records, scored_text
from playscope.plans.prepare import prepare, write_prepared
from playscope.plans.publish import SCORED_POSITIONS, publish_scored, write_published
from playscope.plans.reports import serving_reports
from playscope.session import scratch_path
from playscope.sources import tables
from playscope.sources.delimited import records_by_position, scan_text
from playscope.sources.exports import scan_assignments
from playscope.sources.sinks import write_csv, written


def current_prepared(lines: DataFrame) -> DataFrame:
    """The latest record of every review in prepared lines that has all a score needs."""
    records = parse_lines(lines)
    return latest_records(records.where(~missing_any(SCORE_INPUTS)), columns=["app_id", "review", "recommended", *SCORE_INPUTS[2:]])


def rebuild(spark: SparkSession, export_lines: DataFrame, vector_lines: DataFrame, work: str, published: str) -> dict:
    """Build the serving table at ``published`` from the lines of raw exports and of a word vector file.

    ``work`` is a new folder for what the stages write: typed ``reviews`` and
    ``broken`` records, ``vectors``, ``prepared`` and ``scored`` text, ``clusters``
    as CSV, and ``reports`` answered from the finished table. An earlier table at
    ``published`` is replaced. Returns the silhouette of the clusters and the
    rows of each stage.
    """
    counts = {"import": import_reviews(spark, export_lines, f"{work}/reviews", f"{work}/broken"),
              "vectors": import_vectors(vector_lines, f"{work}/vectors")}
    reviews = as_reviews(spark.read.parquet(f"{work}/reviews"))
    counts["prepared"] = written(prepare(reviews, n=None), lambda rows: write_prepared(rows, f"{work}/prepared"))

    scored = score_records(current_prepared(scan_text(spark, f"{work}/prepared")))
    counts["scored"] = written(scored, lambda rows: scored_text(rows).write.text(f"{work}/scored"))

    vectors = spark.read.parquet(f"{work}/vectors")
    clustered = fitted_clusters(written_points(reviews, vectors))
    counts["clustered"] = written(clustered, lambda rows: write_csv(rows.select("review_id", "cluster_id"), f"{work}/clusters"))
    quality = run_quality(clustered, vector_dimension(vectors)).where("cluster_id is null").first()

    scores = records_by_position(scan_text(spark, f"{work}/scored"), SCORED_POSITIONS)
    table = publish_scored(scores, scan_assignments(spark, f"{work}/clusters"), limit=None)
    counts["published"] = write_published(table, published)
    counts["reports"] = written(serving_reports(spark.read.parquet(published)), lambda rows: rows.write.parquet(f"{work}/reports"))
    return {"silhouette": quality["silhouette"], "rows": counts}


def rebuild_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table built from the raw export and the word vector file."""
    work = scratch_path(spark, "rebuild")
    rebuild(spark, tables.read_table(spark, data_dir, "export_lines"), tables.read_table(spark, data_dir, "vector_lines"),
            work, f"{work}/published")
    return spark.read.parquet(f"{work}/published")
