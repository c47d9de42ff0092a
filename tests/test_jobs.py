"""Command-line jobs end to end on sf0.01, and the laws of the fitted clusters."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from playscope.jobs import (cluster_reviews, parse_review_lines, prepare_reviews,
                            profile_relevancy, publish_reviews, publish_scores, published_reports,
                            score_reviews, validate_reviews)
from playscope.plans import clustering, lines, overview, publish
from playscope.schemas import PREPARED_HEADER
from playscope.sources import tables


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="job-")


@pytest.mark.parametrize("module", [score_reviews, profile_relevancy, parse_review_lines,
                                    validate_reviews, publish_reviews, publish_scores, published_reports,
                                    prepare_reviews, cluster_reviews])
def test_wrong_argument_count_prints_usage(module, capsys):
    assert module.main(["only-one"]) == 2
    assert "usage:" in capsys.readouterr().err


def test_score_reviews_writes_three_decimal_lines(spark, sf001, out, capsys):
    target = os.path.join(out, "scored")
    assert score_reviews.main([f"{sf001}/review_lines.parquet", target]) == 0
    assert '"dropped_missing_input"' in capsys.readouterr().out
    records = [r["value"] for r in lines.scored_text(lines.score_reviews(spark, sf001)).collect()]
    text = [r["value"] for r in spark.read.text(target).collect()]
    # review text keeps any line feed it had inside quotes, as the records do
    assert len(text) == sum(1 + v.count("\n") for v in records)
    for line in records:
        fields = line.split("\t")
        assert len(fields) == 7
        assert all(re.fullmatch(r"-?\d+\.\d{3}", f) for f in fields[3:6])


def test_profile_relevancy_writes_five_fields(spark, sf001, out):
    target = os.path.join(out, "rel")
    assert profile_relevancy.main([f"{sf001}/review_lines.parquet", target]) == 0
    text = [r["value"].split("\t") for r in spark.read.text(target).collect()]
    assert text and all(len(f) == 5 for f in text)


def test_parse_and_validate_jobs(spark, sf001, out):
    assert parse_review_lines.main([f"{sf001}/review_lines.parquet", f"{out}/typed"]) == 0
    assert spark.read.parquet(f"{out}/typed").count() == lines.parse_review_lines(spark, sf001).count()
    assert validate_reviews.main([f"{sf001}/game_reviews.parquet", f"{out}/v", f"{out}/q"]) == 0
    valid = spark.read.parquet(f"{out}/v").count()
    quarantined = spark.read.parquet(f"{out}/q").groupBy("reason").count().collect()
    status = overview.validate_reviews(spark, sf001).groupBy("status").count().collect()
    want = {r["status"]: r["count"] for r in status}
    assert valid == want["valid"]
    assert {r["reason"]: r["count"] for r in quarantined} == {k: v for k, v in want.items() if k != "valid"}


def test_publish_then_reports(spark, sf001, out):
    assert publish_reviews.main([f"{sf001}/game_reviews.parquet",
                                 f"{sf001}/cluster_assignments.parquet", f"{out}/pub"]) == 0
    table = spark.read.parquet(f"{out}/pub")
    assert table.count() == table.select("review_id").distinct().count()
    # a rerun replaces the table and leaves no duplicates
    assert publish_reviews.main([f"{sf001}/game_reviews.parquet",
                                 f"{sf001}/cluster_assignments.parquet", f"{out}/pub"]) == 0
    assert spark.read.parquet(f"{out}/pub").count() == publish.publish_reviews(spark, sf001).count()
    assert published_reports.main([f"{out}/pub", f"{out}/rep"]) == 0
    reports = {r["report"] for r in spark.read.parquet(f"{out}/rep").collect()}
    assert reports == {"cluster_avg_score", "cluster_significant_terms", "cluster_top_terms",
                       "max_score_reviews", "top_reviews"}


def test_prepared_parts_join_to_one_file_with_one_header(spark, sf001, out):
    assert prepare_reviews.main([f"{sf001}/game_reviews.parquet", f"{out}/tsv", "english", "50"]) == 0
    parts = sorted(name for name in os.listdir(f"{out}/tsv") if name.startswith("part-"))
    joined = b"".join(open(f"{out}/tsv/{name}", "rb").read() for name in parts).decode().split("\n")
    assert len(parts) > 1 and joined.count("\t".join(PREPARED_HEADER)) == 1
    assert [line.split("\t")[0] for line in joined] == ["", *map(str, range(50)), ""]
    typed = lines.parse_lines(
        spark.read.text(f"{out}/tsv").select(F.lit("f").alias("file_name"),
                                             F.lit(None).cast("bigint").alias("line_no"),
                                             F.col("value").alias("line")))
    assert typed.count() == 50
    assert sorted(r["row_number"] for r in typed.collect()) == list(range(50))


def test_cluster_job_sample_and_laws(spark, sf001, out, capsys):
    target = os.path.join(out, "clusters")
    assert cluster_reviews.main([f"{sf001}/game_reviews.parquet", f"{sf001}/word_vectors.parquet",
                                 target, "--limit", "800"]) == 0
    assert '"silhouette"' in capsys.readouterr().out
    sample = spark.read.csv(target + "_sample", header=True)
    assert sample.columns == ["review_id", "cluster_id"] and sample.count() > 0


def test_cluster_reviews_laws(spark, sf001):
    reviews = tables.game_reviews(spark, sf001)
    out = clustering.cluster_reviews(spark, sf001)
    # every exported row appears once per clustered row of its id, else once with null
    rows_per_id = {r["review_id"]: r["count"] for r in reviews.groupBy("review_id").count().collect()}
    eligible = reviews.where((F.col("language") == "english") & F.col("recommended")
                             & F.col("review_id").isNotNull())
    clustered_per_id = {r["review_id"]: r["count"] for r in eligible.groupBy("review_id").count().collect()}
    got = {r["review_id"]: r["count"] for r in out.groupBy("review_id").count().collect()}
    for rid, n in rows_per_id.items():
        assert got[rid] == n * clustered_per_id.get(rid, 1)
    nulls = {r["review_id"] for r in out.where(F.col("cluster_id").isNull()).select("review_id").collect()}
    assert nulls == {rid for rid in rows_per_id if rid not in clustered_per_id}
    assert out.where(F.col("cluster_id").isNotNull()).select("cluster_id").distinct().count() == 2


def test_cluster_centre_laws(spark, sf001):
    centres = clustering.cluster_centers(spark, sf001).collect()
    reviews = tables.game_reviews(spark, sf001)
    points = clustering.embed(clustering.clusterable_rows(reviews), tables.word_vectors(spark, sf001))
    pts = [(r["features"], r["copies"]) for r in points.collect()]
    assert sum(c["size"] for c in centres) == sum(w for _, w in pts)
    assert all(c["size"] > 0 for c in centres)

    def d2(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))
    groups = {c["cluster_id"]: [] for c in centres}
    for f, w in pts:
        best = min(centres, key=lambda c: (d2(f, c["center"]), c["cluster_id"]))
        groups[best["cluster_id"]].extend([f] * w)
    means = {}
    for c in centres:
        members = groups[c["cluster_id"]]
        mean = [sum(v[i] for v in members) / len(members) for i in range(len(members[0]))]
        means[c["cluster_id"]] = mean
        scale = max(1e-12, max(abs(x) for x in mean))
        assert max(abs(x - y) for x, y in zip(mean, c["center"])) <= 1e-3 * scale
    nearer = sum(w for f, w in pts
                 if min(means, key=lambda k: (d2(f, means[k]), k)) ==
                 min(centres, key=lambda c: (d2(f, c["center"]), c["cluster_id"]))["cluster_id"])
    assert nearer >= 0.99 * sum(w for _, w in pts)


def test_jobs_chain_from_a_csv_export_to_the_reports(spark, sf001, out):
    reviews = tables.game_reviews(spark, sf001)
    flat = reviews.select(F.col("source_row").alias(" "), *[c for c in reviews.columns if c not in ("source_row", "author")],
                          *[F.col(f"author.{f}").alias(f"author.{f}") for f in reviews.schema["author"].dataType.names])
    flat = flat.withColumnRenamed(" ", "")
    flat.write.option("escape", '"').csv(f"{out}/export", header=True)
    vectors = tables.word_vectors(spark, sf001)
    vectors.select(F.concat_ws(" ", "word", F.concat_ws(" ", F.col("vector").cast("array<string>")))).write.text(f"{out}/vectors")

    assert cluster_reviews.main([f"{out}/export", f"{out}/vectors", f"{out}/labels"]) == 0
    assert publish_reviews.main([f"{out}/export", f"{out}/labels", f"{out}/published"]) == 0
    assert published_reports.main([f"{out}/published", f"{out}/reports"]) == 0
    labels = spark.read.csv(f"{out}/labels", header=True, schema="review_id long, cluster_id int")
    want = publish.publish(reviews, labels).drop("review_text")
    got = spark.read.parquet(f"{out}/published").drop("review_text")
    assert got.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    assert prepare_reviews.main([f"{out}/export", f"{out}/prepared"]) == 0
    assert score_reviews.main([f"{out}/prepared", f"{out}/scored"]) == 0
    assert publish_scores.main([f"{out}/scored", f"{out}/labels", f"{out}/published2"]) == 0
    second = spark.read.parquet(f"{out}/published2")
    assert second.columns == got.columns[:1] + ["review_text"] + got.columns[1:]
    assert second.select("review_id").exceptAll(got.select("review_id")).count() == 0
    assert second.count() > 0.9 * got.count()
