"""Worked examples for scores, game statistics, profiles and relevancy."""

import pytest
from pyspark.sql import functions as F

from playscope.plans.profiles import profile_records, relevancy_records, with_profile_features
from playscope.plans.publish import publish
from playscope.plans.scoring import attach_stats, score_stats, scored_current
from tests.builders import review, reviews_df

# (review_id, app_id, app_name, language, timestamp, recommended, votes, vote score,
#  comments, purchase, free, owned, reviews written, playtime forever, playtime at review)
GOLDEN = [
    (1, 10, "Alpha", "english", 1000, True, 5, 0.5, 0, True, False, 100, 40, 1000.0, 100.0),
    (2, 10, "Alpha", "english", 2000, False, 9, 0.0, 2, True, True, 25, 10, 500.0, 300.0),
    (3, 10, "Alpha", "english", 3000, True, 0, 1.0, 4, False, False, 50, 30, 50.0, 500.0),
    (4, 10, "Alpha", "spanish", 1500, True, 15, 0.2, 1, True, False, 76, 11, 500.0, 200.0),
    (5, 20, "Beta", "english", 5000, True, 2, 0.4, 0, True, False, 8, 3, 0.0, 60.0),
    (6, 30, "Gamma", "english", 7000, False, 1, 0.0, 0, True, False, 0, 1, 10.0, 0.0),
]

EXPECTED = {
    # review_id: (score, game mean, game max, total, profile, relevancy, profile relevancy)
    1: (35, 20.25, 35, 4, "english|Positive|44|Steam|Purchased", 0.15, 0.135),
    2: (0, 20.25, 35, 4, "english|Negative|11|Steam|Free", 0.35, 0.35),
    3: (11, 20.25, 35, 4, "english|Positive|23|Not Steam|Purchased", 1.0, 1.0),
    4: (35, 20.25, 35, 4, "spanish|Positive|42|Steam|Purchased", 0.235, 0.235),
    5: (12, 12, 12, 1, "english|Positive|44|Steam|Purchased", 0.12, 0.135),
    6: (0, 0, 0, 1, "english|Negative|14|Steam|Purchased", 0.0, 0.0),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [review(review_id=r, app_id=a, app_name=n, language=lang, timestamp_created=t,
                   timestamp_updated=t, recommended=rec, votes_helpful=v,
                   weighted_vote_score=w, comment_count=c, steam_purchase=p,
                   received_for_free=fr,
                   author=dict(num_games_owned=o, num_reviews=nr, playtime_forever=pf,
                               playtime_at_review=pr))
            for r, a, n, lang, t, rec, v, w, c, p, fr, o, nr, pf, pr in GOLDEN]
    return reviews_df(spark, rows)


def test_scores_and_game_stats(golden):
    got = {r["review_id"]: r for r in attach_stats(scored_current(golden)).collect()}
    for rid, (score, mean, top, total, *_rest) in EXPECTED.items():
        assert got[rid]["review_score"] == pytest.approx(score)
        assert float(got[rid]["app_avg_score"]) == pytest.approx(mean)
        assert got[rid]["app_max_score"] == pytest.approx(top)
        assert got[rid]["total_reviews"] == total


def test_zero_scores_count_in_stats(golden):
    stats = {r["app_id"]: r for r in score_stats(scored_current(golden)).collect()}
    assert stats[10]["n"] == 4 and stats[10]["score_sum"] == pytest.approx(81)
    assert stats[30]["max_score"] == 0.0


def test_profiles_and_relevancy(golden):
    got = {r["review_id"]: r for r in relevancy_records(golden).collect()}
    for rid, (*_s, profile, rel, prof_rel) in EXPECTED.items():
        assert got[rid]["profile"] == profile
        assert got[rid]["relevancy"] == pytest.approx(rel)
        assert got[rid]["profile_relevancy"] == pytest.approx(prof_rel)


def test_bin_edges_belong_to_lower_bin(golden):
    feats = {r["review_id"]: r for r in with_profile_features(profile_records(golden)).collect()}
    assert (feats[2]["owned_bin"], feats[2]["reviews_bin"]) == ("1", "1")   # exactly 0.25
    assert (feats[3]["owned_bin"], feats[3]["reviews_bin"]) == ("2", "3")   # 0.5 and 0.75
    assert feats[6]["owned_ratio"] == 0.0                                   # max 0 gives 0


def test_null_flags_count_as_false(spark):
    rows = [review(review_id=1, recommended=True, steam_purchase=True, received_for_free=True),
            review(review_id=2, recommended=True, steam_purchase=True, received_for_free=False)]
    df = reviews_df(spark, rows).withColumn("received_for_free", F.lit(None).cast("boolean"))
    profiles = {r["review_id"]: r["profile"] for r in
                with_profile_features(profile_records(df)).collect()}
    assert profiles[1].endswith("|Purchased") and profiles[2].endswith("|Purchased")


def test_latest_edit_wins_and_copies_collapse(spark):
    rows = [review(review_id=7, source_row=1, timestamp_updated=100, recommended=False),
            review(review_id=7, source_row=5, timestamp_updated=200, recommended=True,
                   author=dict(playtime_forever=100.0)),
            review(review_id=7, source_row=5, timestamp_updated=200, recommended=True,
                   author=dict(playtime_forever=100.0)),
            review(review_id=None, source_row=9)]
    got = scored_current(reviews_df(spark, rows)).collect()
    assert [(r["review_id"], r["review_score"]) for r in got] == [(7, 12.0)]


def test_publish_keeps_stats_of_unlabelled_and_caps_by_id(spark):
    rows = [review(review_id=i, app_id=1, recommended=i % 2 == 0,
                   author=dict(playtime_forever=float(i))) for i in range(1, 9)]
    reviews = reviews_df(spark, rows)
    labels = spark.createDataFrame([(i, i % 3) for i in range(1, 9)] + [(3, None), (None, 1)],
                                   "review_id bigint, cluster_id int")
    capped = publish(reviews, labels, limit=5).orderBy("review_id").collect()
    assert [r["review_id"] for r in capped] == [1, 2, 3, 4, 5]
    assert all(r["total_reviews"] == 8 for r in capped)
    # scores of the even ids: 10.04, 10.08, 10.12, 10.16; the mean counts the zeros too
    assert capped[0]["app_avg_score"] == pytest.approx(round((10.04 + 10.08 + 10.12 + 10.16) / 8, 3))
    assert capped[0]["cluster_id"] == 1


def test_rounding_ties_go_away_from_zero(spark):
    from playscope.functions.scores import round_half_away
    df = spark.createDataFrame([(27.2425,), (0.0005,), (2.0004999,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x")).collect()]
    assert got == [27.243, 0.001, 2.0]
