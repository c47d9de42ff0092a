"""Streaming jobs on small streams built here, one Parquet file per batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playscope.plans.publish import publish
from playscope.plans.reports import cluster_avg_score_report
from playscope.streaming import jobs
from playscope.streaming.sources import review_stream
from tests.builders import review, reviews_df


def _stream(spark, batches):
    root = tempfile.mkdtemp(prefix="stream-")
    for i, rows in enumerate(batches):
        folder = os.path.join(root, "src", f"batch={i:03d}")
        reviews_df(spark, rows).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_600_000_000 + i, 1_600_000_000 + i))
    return review_stream(spark, os.path.join(root, "src", "*", "*.parquet")), root


def _r(review_id, source_row, ts, app, playtime, recommended=True, votes=0):
    return review(review_id=review_id, source_row=source_row, timestamp_updated=ts,
                  app_id=app, recommended=recommended, votes_helpful=votes,
                  author=dict(playtime_forever=playtime))


def test_game_stats_follow_edits_and_retracted_maxima(spark):
    batches = [
        [_r(1, 1, 100, 7, 4500.0), _r(2, 2, 100, 7, 2000.0), _r(3, 3, 100, 8, 0.0)],
        [_r(1, 4, 200, 7, 0.0), _r(1, 4, 200, 7, 0.0)],            # the maximum is edited down
        [_r(2, 5, 50, 7, 9999.0), _r(3, 6, 300, 8, 100.0, recommended=False)],  # stale edit, unscored
        [_r(4, 7, 400, 9, None)],                                   # no playtime: not scored
    ]
    stream, root = _stream(spark, batches)
    jobs.run_game_score_stats(stream, f"{root}/out", f"{root}/ckpt")
    got = {r["app_id"]: r for r in jobs.game_score_stats_result(spark, f"{root}/out").collect()}
    assert set(got) == {7, 8}
    assert got[7]["n"] == 2 and got[7]["max_score"] == pytest.approx(50.0)
    assert got[7]["score_sum"] == pytest.approx(60.0) and got[7]["avg_score"] == pytest.approx(30.0)
    assert got[8]["n"] == 1 and got[8]["max_score"] == 0.0
    updates = spark.read.parquet(f"{root}/out/updates")
    assert {r["batch_id"] for r in updates.collect()} == {0, 1, 2}


def test_windowed_counts_drop_late_rows(spark):
    day = 86400
    batches = [[_r(1, 1, 10 * day, 7, 1.0), _r(2, 2, 20 * day, 7, 1.0)],
               [_r(3, 3, 12 * day, 7, 1.0), _r(4, 4, 14 * day, 7, 1.0)],   # 8 days late, 6 days late
               [_r(4, 4, 14 * day, 7, 1.0)]]                              # a copy across batches
    stream, root = _stream(spark, batches)
    jobs.run_windowed_counts(stream, f"{root}/out", f"{root}/ckpt")
    got = {(r["app_id"], r["day"].toordinal() - 719163): r["n"]
           for r in jobs.windowed_counts_result(spark, f"{root}/out").collect()}
    assert got == {(7, 10): 1, (7, 20): 1, (7, 14): 1}
    late = spark.read.parquet(f"{root}/out/late").collect()
    assert [r["source_row"] for r in late] == [3]


def test_ingest_lands_each_row_once_and_quarantines(spark):
    batches = [[_r(1, 1, 100, 7, 10.0), _r(None, 2, 100, 7, 10.0), _r(3, 3, 100, 7, None)],
               [_r(3, 3, 100, 7, None), _r(4, 4, 100, 7, 5.0), _r(4, 4, 100, 7, 5.0)]]  # copies
    stream, root = _stream(spark, batches)
    jobs.run_ingest(stream, f"{root}/out", f"{root}/ckpt")
    got = sorted((r["source_row"], r["status"]) for r in jobs.ingest_result(spark, f"{root}/out").collect())
    assert got == [(1, "valid"), (2, "null_review_id"), (3, "missing_playtime"), (4, "valid")]
    reasons = {r["reason"] for r in spark.read.parquet(f"{root}/out/quarantine").collect()}
    assert reasons == {"null_review_id", "missing_playtime"}
    removed = sum(r["copies_removed"] for r in spark.read.parquet(f"{root}/out/state").collect())
    assert removed == 2


def test_streams_survive_empty_files_and_late_records(spark):
    stream, root = _stream(spark, [
        [], [_r(1, 5, 10, 7, 1.0), _r(2, 9, 20, 7, 1.0)], [], [_r(2, 9, 20, 7, 1.0), _r(3, 7, 15, 7, 1.0)], []])
    jobs.run_ingest(stream, f"{root}/ingest", f"{root}/c1")
    assert sorted(r.source_row for r in jobs.ingest_result(spark, f"{root}/ingest").collect()) == [5, 7, 9]
    jobs.run_windowed_counts(stream, f"{root}/counts", f"{root}/c2")
    assert sum(r.n for r in jobs.windowed_counts_result(spark, f"{root}/counts").collect()) == 3


def test_a_heavily_repeated_review_counts_once(spark):
    stream, root = _stream(spark, [
        [_r(1, i, i, 7, 50.0 * i) for i in range(3000)] + [_r(2, 5000, 1, 7, 0.0)],
        [_r(1, 6000 + i % 5, 9000, 8, 100.0) for i in range(3000)]])
    jobs.run_game_score_stats(stream, f"{root}/out", f"{root}/ckpt")
    got = {r.app_id: (r.n, r.max_score) for r in jobs.game_score_stats_result(spark, f"{root}/out").collect()}
    assert got == {7: (1, 10.0), 8: (1, 12.0)}


def test_published_stream_keeps_all_rows_without_a_limit(spark):
    stream, root = _stream(spark, [[_r(1, 1, 1, 7, 50.0), _r(2, 2, 1, 7, 0.0)], [], [_r(1, 3, 2, 7, 100.0)]])
    labels = spark.createDataFrame([(1, 0), (2, 1)], "review_id long, cluster_id int")
    jobs.run_publish(stream, labels, f"{root}/out", f"{root}/ckpt", limit=None)
    got = sorted((r.review_id, r.review_score, r.app_max_score, r.total_reviews, r.cluster_id)
                 for r in jobs.published_result(spark, f"{root}/out").collect())
    assert got == [(1, 12.0, 12.0, 2, 0), (2, 10.0, 12.0, 2, 1)]


def test_results_leave_out_a_batch_that_was_stopped_half_way(spark):
    stream, root = _stream(spark, [[_r(1, 1, 1, 7, 1.0)]])
    jobs.run_ingest(stream, f"{root}/out", f"{root}/ckpt")
    reviews_df(spark, [_r(2, 2, 1, 7, 1.0)]).write.parquet(f"{root}/out/valid/batch_id=1")
    assert [r.source_row for r in jobs.ingest_result(spark, f"{root}/out").collect()] == [1]


def test_a_small_batch_leaves_most_files_alone(spark):
    first = [_r(k, k, 1, k % 5, 50.0 * k) for k in range(400)]
    stream, root = _stream(spark, [first, [_r(7, 1000, 2, 1, 0.0), _r(900, 1001, 2, 1, 5.0)], [_r(7, 999, 1, 1, 9.0)]])
    labels = spark.createDataFrame([(k, k % 3) for k in range(1000)], "review_id long, cluster_id int")
    jobs.run_publish(stream, labels, f"{root}/out", f"{root}/ckpt", parts=16, limit=300, report=True)
    written = [len([name for name in os.listdir(f"{root}/out/current/rows/batch_id={n}") if name.startswith("part=")])
               for n in range(3)]
    assert written[0] == 16 and written[1] <= 2 and written[2] == 1
    everything = reviews_df(spark, [r for rows in ([*first, _r(7, 1000, 2, 1, 0.0), _r(900, 1001, 2, 1, 5.0)],) for r in rows])
    want = publish(everything, labels, limit=300)
    got = jobs.published_result(spark, f"{root}/out")
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect()) and got.count() == 300
    report = jobs.cluster_report_result(spark, f"{root}/out").collect()
    assert sorted(report) == sorted(cluster_avg_score_report(want).collect())


def test_latest_reviews_need_no_state_beside_their_table(spark):
    stream, root = _stream(spark, [
        [_r(1, 1, 10, 7, 1.0), _r(1, 1, 10, 7, 1.0), _r(2, 2, 10, 7, 1.0), _r(None, 3, 10, 7, 1.0)],
        [_r(1, 4, 5, 8, 1.0), _r(2, 5, 20, 8, 1.0)], [], [_r(3, 6, 1, 7, 1.0)]])
    jobs.run_latest_reviews(stream, f"{root}/out", f"{root}/ckpt")
    got = sorted((r.review_id, r.source_row, r.app_id, r.n_records) for r in jobs.latest_reviews_result(spark, f"{root}/out").collect())
    assert got == [(1, 1, 7, 3), (2, 5, 8, 2), (3, 6, 7, 1)]
    assert not os.path.exists(f"{root}/ckpt/state")


def test_only_copies_are_regrouped(spark):
    rows = [_r(None if i == 3 else i, i, 1, 7, 1.0) for i in range(6)]

    def unseen(batch, landed=(), mark=None):
        prev = None if mark is None else {"max_source_row": mark}
        df = reviews_df(spark, batch).withColumn("source_row", F.expr("nullif(source_row, 8)"))
        return jobs._unseen(df, prev, list(landed), [])

    plan = unseen(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
    without_place = [_r(8, 8, 1, 7, 1.0)] * 2
    got = [r.source_row for r in unseen(rows + rows[2:4] + without_place).collect()]
    assert sorted(got, key=str) == [0, 1, 2, 3, 4, 5, None]
    landed = [reviews_df(spark, rows[:2]), reviews_df(spark, rows[3:4])]
    assert sorted(r.source_row for r in unseen(rows + rows[3:], landed, mark=3).collect()) == [2, 4, 5]
