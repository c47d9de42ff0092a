"""What is learned from reviews: verdicts judged from texts, word vectors, and games for reviewers."""

import itertools
import tempfile

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from playscope.functions.text import embedding_tokens
from playscope.jobs import train_word_vectors as train_job
from playscope.operators.records import current_reviews
from playscope.plans.clustering import embedded_reviews
from playscope.plans import recommend as recommending
from playscope.plans.recommend import recommend, reviewer_games
from playscope.plans.verdicts import predict
from playscope.plans.word_vectors import train, train_word_vectors
from playscope.sources.tables import game_reviews
from tests.builders import review, reviews_df


def pair_share(rows):
    """Share of (recommending, other) pairs in which the former has the higher probability, ties half."""
    good = np.array([r.probability for r in rows if r.recommended])
    bad = np.sort([r.probability for r in rows if not r.recommended])
    return (np.searchsorted(bad, good, "left") + np.searchsorted(bad, good, "right")).sum() / 2 / len(good) / len(bad)


def test_verdicts_follow_from_texts_of_other_folds(spark, sf001):
    current = current_reviews(game_reviews(spark, sf001), columns=["review", "recommended", "language"])
    rows = predict(current).join(current.select("review_id", "language", "review"), "review_id").collect()
    assert len(rows) == current.count() and {r.fold for r in rows} == {0, 1, 2}
    assert pair_share([r for r in rows if r.language == "english"]) > 0.62
    assert abs(np.mean([r.probability for r in rows]) - np.mean([r.recommended for r in rows])) < 0.05
    by_text = {}
    for r in rows:
        by_text.setdefault((r.fold, (r.review or "").strip()), set()).add(r.probability)
    assert all(len(found) == 1 for found in by_text.values())

    flipped = current.withColumn("recommended", F.col("recommended") != (F.pmod(F.xxhash64("review_id"), F.lit(3)) == 1))
    after = {r.review_id: r.probability for r in predict(flipped).where("fold = 1").collect()}
    assert after and all(abs(after[r.review_id] - r.probability) < 0.001 for r in rows if r.fold == 1)


def test_verdicts_of_few_reviews(spark):
    alone = predict(current_reviews(reviews_df(spark, [review(review_id=1)]))).collect()
    assert [r.probability for r in alone] == [None]
    for verdict in (True, False):
        rows = [review(review_id=i, review=text, recommended=verdict) for i, text in enumerate([None, "", " ", "fun"] * 3)]
        assert {r.probability for r in predict(current_reviews(reviews_df(spark, rows))).collect()} == {float(verdict)}
    assert predict(current_reviews(reviews_df(spark, []))).collect() == []


def test_verdicts_in_a_session_that_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = [review(review_id=i, review=text, recommended=text == "fun") for i, text in enumerate(["fun", "dull"] * 6)]
    found = {r.review_id: r.probability for r in predict(current_reviews(reviews_df(spark, rows))).collect()}
    assert len(found) == 12 and all(0 <= p <= 1 for p in found.values())


def test_words_used_together_lie_closer(spark, sf001):
    rows = {r.word: r for r in train_word_vectors(spark, sf001).collect()}
    texts = [r.tokens for r in current_reviews(game_reviews(spark, sf001), columns=["review"])
             .select(embedding_tokens("review").alias("tokens")).collect()]
    uses = {}
    for word in itertools.chain.from_iterable(texts):
        uses[word] = uses.get(word, 0) + 1
    assert {word: r.n for word, r in rows.items()} == {word: n for word, n in uses.items() if n >= 5}
    vectors = np.array([r.vector for r in rows.values()])
    assert vectors.shape[1] == 25 and np.isfinite(vectors).all() and np.abs(vectors).max(axis=1).min() > 0

    at = {word: i for i, word in enumerate(rows)}
    holds = np.zeros((len(texts), len(at)), np.float32)
    for i, tokens in enumerate(texts):
        holds[i, [at[t] for t in tokens if t in at]] = 1
    common = holds.sum(axis=0) >= 20
    holds, vectors = holds[:, common], vectors[common]
    share = holds.mean(axis=0)
    a, b = np.triu_indices(len(share), 1)
    lift = (holds.T @ holds / len(texts))[a, b] / share[a] / share[b]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = (unit @ unit.T)[a, b]
    together = np.argsort(-lift)[:len(lift) // 20]
    assert cosine[together].mean() > cosine.mean() + 0.1


def test_word_vectors_of_few_texts(spark):
    # made-up reviews: a word that is always alone, two that always meet, and one that is too rare
    rows = [review(review_id=i, review=text) for i, text in enumerate(["alone"] * 5 + ["good game"] * 5 + ["rare", None, ""])]
    found = {r.word: r.vector for r in train(reviews_df(spark, rows)).collect()}
    assert set(found) == {"alone", "good", "game"}
    assert all(np.linalg.norm(v) == pytest.approx(1, abs=1e-5) for v in found.values())
    assert train(reviews_df(spark, [])).collect() == []


def test_embedding_reads_the_trained_vectors(spark, sf001, data_root):
    out = tempfile.mkdtemp(prefix="vectors-") + "/table"
    reviews = f"{data_root}/sf0.001/game_reviews.parquet"
    assert train_job.main([reviews, out]) == 0
    points = embedded_reviews(spark.read.parquet(reviews), spark.read.parquet(out)).collect()
    assert points and any(r.n_known > 0 for r in points) and all(len(r.features) == 25 for r in points)


def test_reviewed_games_are_never_recommended(spark):
    # made-up reviewers: 1 and 2 like games 10 and 20, 2 also 30; 3 likes 10 but rejected 20; nobody knows 4
    likes = [(1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 10), (None, 10)]
    rows = [review(review_id=i, app_id=app, author={"steamid": who}) for i, (who, app) in enumerate(likes)]
    rows.append(review(review_id=90, app_id=20, recommended=False, author={"steamid": 3}))
    rows.append(review(review_id=91, app_id=10, recommended=False, author={"steamid": 4}))
    found = {(r.steamid, r.app_id): (r.score, r.rank) for r in recommend(reviewer_games(reviews_df(spark, rows))).collect()}
    near_10, near_20 = 1 / 3 ** 0.5, 1 / 2 ** 0.5
    assert found == {(1, 30): (round(near_10 + near_20, 9), 1), (3, 30): (round(near_10, 9), 1)}


def test_only_the_best_games_of_a_taste_move(spark, monkeypatch):
    # made-up reviewers: each likes three of 40 games in a row, so every taste has several candidates
    rows = [review(review_id=3 * who + i, app_id=(who * 7 + i * i) % 40, author={"steamid": who}) for who in range(120) for i in range(3)]
    games = reviewer_games(reviews_df(spark, rows)).localCheckpoint()
    whole = sorted(recommend(games, 2).collect())
    plan = recommend(games, 2)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan and len(whole) == 240
    monkeypatch.setattr(recommending, "REVIEWERS_AT_ONCE", 30)
    monkeypatch.setattr(recommending, "GAMES_AT_ONCE", 10)
    monkeypatch.setattr(recommending, "TASTES_AT_ONCE", 7)
    assert sorted(recommend(games, 2).collect()) == whole
