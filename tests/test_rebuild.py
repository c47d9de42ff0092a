"""From raw text to reports in one run, against the jobs on typed tables."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playscope.jobs import cluster_reviews, rebuild_serving_table
from playscope.plans import clustering, imports, lines
from playscope.plans.publish import publish
from playscope.plans.reports import serving_reports
from playscope.plans.trends import co_reviewed, liked_pairs, monthly_trend
from playscope.sources.exports import scan_assignments
from tests.builders import review, reviews_df


def test_rebuilt_table_equals_publishing_typed_reviews(spark, sf001, capsys):
    out = tempfile.mkdtemp(prefix="rebuild-")
    assert rebuild_serving_table.main([f"{sf001}/export_lines.parquet", f"{sf001}/vector_lines.parquet", f"{out}/work", f"{out}/table"]) == 0
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    reviews = imports.as_reviews(imports.import_review_export(spark, sf001))
    want = publish(reviews.where("votes_helpful is not null and app_id is not null"), scan_assignments(spark, f"{out}/work/clusters"), None)
    cleaned = F.coalesce(F.translate("review", "\n\r\t", ""), F.lit(""))
    latest = reviews.where("language = 'english' and votes_helpful is not null and author.playtime_forever is not null")
    texts = {(r.review_id, r.text) for r in latest.select("review_id", cleaned.alias("text")).collect()}
    got = spark.read.parquet(f"{out}/table")
    columns = [name for name in want.columns if name != "review_text"]
    assert sorted(got.select(columns).collect()) == sorted(want.select(columns).collect())
    assert all((r.review_id, r.review_text) in texts for r in got.collect())
    rows = report["rows"]
    assert rows["published"] == got.count() > 0 and rows["import"]["imported"] == reviews.count()
    assert rows["prepared"] == reviews.where("language = 'english'").count() and -1 <= report["silhouette"] <= 1
    assert sorted(spark.read.parquet(f"{out}/work/reports").collect()) == sorted(serving_reports(got).collect())


def test_word_vector_lines(spark):
    def table(texts):
        return spark.createDataFrame([(k + 1, text) for k, text in enumerate(texts)], "line_no long, line string")
    entries = imports.vector_entries(table(["9 2", "Game 1.5 -2", "game 0 0.00001 ", "Game 3 3", "cut 1", "odd x 1", "nan NaN 1", "", " 1 2"]))
    got = {r.word: r.vector for r in imports.first_vectors(entries).collect()}
    assert got == {"Game": [1.5, -2.0], "game": [0.0, pytest.approx(1e-5)]}
    for first in ("word 1 2", "", "5", "5 x"):
        with pytest.raises(ValueError, match="first line"):
            imports.vector_entries(table([first, "a 1 2"]))


def test_relevancy_lines_read_back_exactly(spark, sf001):
    rows = lines.profile_relevancy_text(spark, sf001)
    odd = spark.createDataFrame([("a\tb\r\nc", 1, "p", x, -x) for x in (0.0, 0.25, 5e-5, 1.2e-7, 1e16, 1 / 3, 0.002, 2e-323)],
                                rows.drop("line").schema)
    written = lines.relevancy_text(odd).collect()
    assert [r.line.split("\t")[3] for r in written[:5]] == ["0.0", "0.25", "5e-05", "1.2e-07", "1e+16"]
    for r in rows.collect() + written:
        name, review_id, profile, relevancy, mean = r.line.split("\t")
        assert (name, int(review_id), profile, float(relevancy), float(mean)) == tuple(r)[1:]


def test_runs_are_kept_in_a_history(spark, sf001):
    out = tempfile.mkdtemp(prefix="runs-")
    for n in ("300", "600"):
        assert cluster_reviews.main([f"{sf001}/game_reviews.parquet", f"{sf001}/word_vectors.parquet", f"{out}/labels", "--limit", n,
                                     "--history", f"{out}/runs"]) == 0
    runs = spark.read.parquet(f"{out}/runs").orderBy("finished_at").collect()
    assert len(runs) == 2 and runs[0].n < runs[1].n and os.path.isdir(f"{out}/labels_sample")


def test_quality_of_a_run(spark, sf001):
    rows = {r.cluster_id: r for r in clustering.cluster_reviews_silhouette(spark, sf001).collect()}
    assert set(rows) == {0, 1, None} and rows[None].center is None
    assert rows[None].n == rows[0].n + rows[1].n
    assert rows[None].silhouette == pytest.approx(sum(rows[k].n * rows[k].silhouette for k in (0, 1)) / rows[None].n)
    points = spark.createDataFrame([(1, [1.0, 2.0], 3), (2, [1.0, 2.0], 1)], "review_id long, features array<double>, copies long")
    alone = {r.cluster_id: (r.n, r.silhouette) for r in clustering.run_quality(clustering.fitted_clusters(points), 2).collect()}
    assert alone == {0: (4, None), None: (4, None)}
    none = clustering.run_quality(clustering.fitted_clusters(points.limit(0)), 2).collect()
    assert [tuple(r) for r in none] == [(None, 0, None, None)]


def test_a_very_active_reviewer_is_dealt_over_tasks(spark):
    games = spark.range(700).selectExpr("1L as steamid", "id as app_id")
    likes = games.union(spark.createDataFrame([(2, 5), (2, 9), (2, 9), (3, 9)], "steamid long, app_id long"))
    pairs = liked_pairs(likes)
    assert pairs.count() == 700 * 699 // 2
    assert [(r.app_id, r.other_app_id) for r in pairs.where("n_common = 2").collect()] == [(5, 9)]
    assert co_reviewed(reviews_df(spark, [review(review_id=1, source_row=1)])).count() == 0


def test_trend_fills_months_without_reviews(spark):
    day = 86400
    rows = [review(review_id=k, source_row=k, app_id=7, timestamp_created=t * day, timestamp_updated=t * day, recommended=k != 2)
            for k, t in ((1, 30), (2, 31), (3, 95))]  # 31 January, 1 February and 6 April 1970
    got = [(str(r.month), r.n_reviews, r.recommended_share, r.total_reviews) for r in
           monthly_trend(reviews_df(spark, rows)).orderBy("month").collect()]
    assert got == [("1970-01-01", 1, 1.0, 1), ("1970-02-01", 1, 0.0, 2), ("1970-03-01", 0, None, 2), ("1970-04-01", 1, 1.0, 3)]
