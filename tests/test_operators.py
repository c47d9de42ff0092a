"""Global numbering, count expansion, latest records and plan shapes."""

import os
import tempfile

from pyspark.sql import functions as F

from playscope.operators.expand import expand_counts
from playscope.operators.ranking import number_rows, top_n_per_group
from playscope.operators.records import latest_records
from playscope.plans.prepare import prepare, write_prepared
from playscope.plans.lines import parse_lines
from playscope.plans import overview, publish, scoring
from playscope.sources.delimited import scan_text
from tests.builders import review, reviews_df


def test_number_rows_is_exact_and_ordered(spark):
    keys = [(k % 37, k) for k in range(500)] + [(5, -1)] * 3   # repeated order keys
    df = spark.createDataFrame(keys, "k long, v long").repartition(7)
    rows = number_rows(df, [F.col("k").asc()]).collect()
    numbers = sorted(r["row_number"] for r in rows)
    assert numbers == list(range(len(keys)))
    by_pos = sorted(rows, key=lambda r: r["row_number"])
    assert [r["k"] for r in by_pos] == sorted(k for k, _ in keys)


def test_expand_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 0), (3, 70000)], "id long, n long")
    got = expand_counts(df, "n", chunk_rows=1000).groupBy("id").count().collect()
    assert {r["id"]: r["count"] for r in got} == {1: 3, 3: 70000}


def test_latest_records_prefers_update_then_position(spark):
    rows = [review(review_id=1, source_row=1, timestamp_updated=5, review="old"),
            review(review_id=1, source_row=2, timestamp_updated=9, review="new"),
            review(review_id=1, source_row=3, timestamp_updated=9, review="newer"),
            review(review_id=2, source_row=4, timestamp_updated=1, review=None)]
    got = {r["review_id"]: r for r in latest_records(reviews_df(spark, rows), count_as="n").collect()}
    assert got[1]["review"] == "newer" and got[1]["n"] == 3
    assert got[2]["review"] is None


def test_top_n_per_group_keeps_n(spark):
    df = spark.createDataFrame([(g, i) for g in range(3) for i in range(20)], "g long, v long")
    out = top_n_per_group(df, "g", [F.col("v").desc()], 4).collect()
    assert sorted((r["g"], r["v"]) for r in out) == [(g, v) for g in range(3) for v in range(16, 20)]


def test_prepare_round_trip(spark):
    rows = [review(review_id=1, source_row=30, review='said "hi",\ncomma\tand\rCR'),
            review(review_id=2, source_row=10, review=None, language="english"),
            review(review_id=3, source_row=20, review="other", language="spanish"),
            review(review_id=4, source_row=10, review=None, language="english")]
    prepared = prepare(reviews_df(spark, rows), n=2)
    got = prepared.orderBy("row_number").collect()
    assert [r["row_number"] for r in got] == [0, 1]
    assert [r["source_row"] for r in got] == [10, 10]
    full = prepare(reviews_df(spark, rows)).orderBy("row_number").collect()
    assert full[2]["review"] == 'said "hi",commaandCR' and full[0]["review"] is None
    out = tempfile.mkdtemp(prefix="prepared-")
    write_prepared(prepare(reviews_df(spark, rows)), os.path.join(out, "tsv"))
    back = parse_lines(scan_text(spark, os.path.join(out, "tsv"))).orderBy("row_number").collect()
    assert [r["review_id"] for r in back] == [r["review_id"] for r in full]
    assert back[2]["review"] == 'said "hi",commaandCR'
    first_line = spark.read.text(os.path.join(out, "tsv")).first()["value"]
    assert first_line.split("\t")[:2] == ["", "source_row"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_on_the_jvm(spark, sf001):
    for q in (overview.game_summary, scoring.attach_game_stats, publish.publish_reviews):
        plan = _plan(q(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stats_join_is_broadcast(spark, sf001):
    plan = _plan(scoring.attach_game_stats(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_running_max_before_matches_python(spark):
    import random
    rnd = random.Random(3)
    rows = [(i * 3 + rnd.randrange(3), rnd.randrange(1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    from playscope.operators.ranking import running_max_before
    got = {r["k"]: r["prior_max"] for r in running_max_before(df, "k", "v").collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        best = v if best is None else max(best, v)


def test_prepared_parts_are_in_row_order(spark, sf001):
    out = tempfile.mkdtemp(prefix="prepared-order-")
    from playscope.sources import tables
    write_prepared(prepare(tables.game_reviews(spark, sf001)), os.path.join(out, "tsv"))
    parts = sorted(p for p in os.listdir(os.path.join(out, "tsv")) if p.startswith("part-"))
    numbers = []
    for p in parts:
        with open(os.path.join(out, "tsv", p), encoding="utf-8") as f:
            numbers += [line.split("\t", 1)[0] for line in f]
    assert numbers == ["", *map(str, range(len(numbers) - 1))]  # one header, then every row in order
