"""Queries without an exact SQL statement, against plain Python (and numpy)
recomputations over the sf0.01 tables."""

import math
import re
import unicodedata

import duckdb
import numpy as np
import pytest
import regex

from playscope.plans import clustering, overview, publish, reports, scoring, terms
from tests.helpers import duck

RUN = r"[\p{L}\p{N}\p{M}_--[\p{Han}\p{Hiragana}]]"
START = r"[\p{L}\p{N}_--[\p{Han}\p{Hiragana}]]"
TERM = r"[\p{Han}\p{Hiragana}]|" + START + RUN + r"*(?:['’.]" + RUN + r"+)*"


def py_terms(text):
    return set(regex.findall(TERM, text.lower(), flags=regex.V1)) if text else set()


def py_tokens(text):
    if not text:
        return []
    low = unicodedata.normalize("NFD", text.lower())
    low = unicodedata.normalize("NFC", "".join(c for c in low if unicodedata.category(c) != "Mn"))
    return [t for t in re.findall(r"(?:(?!\d)\w)+", low) if 2 <= len(t) <= 15 and not t.startswith("_")]


@pytest.fixture(scope="module")
def published_rows(sf001):
    _, rows = duck(sf001, publish.PUBLISH_REVIEWS_SQL)
    return rows  # review_id, review_text, app_id, score, avg, max, total, cluster_id


def _top_groups(group_of_row, n):
    sizes = {}
    for g in group_of_row:
        sizes[g] = sizes.get(g, 0) + 1
    return sorted(sizes, key=lambda g: (-sizes[g], g))[:n], sizes


def test_cluster_term_reports(spark, sf001, published_rows):
    top2, sizes = _top_groups([r[7] for r in published_rows], 2)
    want = {}
    for c in top2:
        counts = {}
        for r in published_rows:
            if r[7] == c:
                for t in py_terms(r[1]):
                    counts[t] = counts.get(t, 0) + 1
        for rank, t in enumerate(sorted(counts, key=lambda t: (-counts[t], t))[:20], start=1):
            want[(c, t)] = (counts[t], rank)
    got = {(r["cluster_id"], r["term"]): (r["doc_count"], r["rank"])
           for r in reports.cluster_top_terms(spark, sf001).collect()}
    assert got == want

    top10, sizes = _top_groups([r[7] for r in published_rows], 10)
    bg = {}
    for r in published_rows:
        for t in py_terms(r[1]):
            bg[t] = bg.get(t, 0) + 1
    total = len(published_rows)
    want = {}
    for c in top10:
        counts = {}
        for r in published_rows:
            if r[7] == c:
                for t in py_terms(r[1]):
                    counts[t] = counts.get(t, 0) + 1
        scored = {}
        for t, dc in counts.items():
            fg, b = dc / sizes[c], bg[t] / total
            if fg > b and dc >= 3:
                scored[t] = (fg - b) * fg / b
        for rank, t in enumerate(sorted(scored, key=lambda t: (-scored[t], t))[:10], start=1):
            want[(c, t)] = (counts[t], bg[t], scored[t], rank)
    got = {(r["cluster_id"], r["term"]): (r["doc_count"], r["bg_count"], r["score"], r["rank"])
           for r in reports.cluster_significant_terms(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and got[k][3] == want[k][3]
        assert got[k][2] == pytest.approx(want[k][2], rel=1e-12)


def test_game_term_reports(spark, sf001):
    sql = overview.CURRENT_REVIEWS_CTE + "SELECT app_id, review FROM cur WHERE language = 'english'"
    _, rows = duck(sf001, sql)
    top10, sizes = _top_groups([r[0] for r in rows], 10)
    want = {}
    for g in top10:
        counts = {}
        for app, text in rows:
            if app == g:
                for t in py_terms(text):
                    counts[t] = counts.get(t, 0) + 1
        for rank, t in enumerate(sorted(counts, key=lambda t: (-counts[t], t))[:20], start=1):
            want[(g, t)] = (counts[t], rank)
    got = {(r["app_id"], r["term"]): (r["doc_count"], r["rank"])
           for r in terms.game_top_terms(spark, sf001).collect()}
    assert got == want


@pytest.fixture(scope="module")
def vectors(sf001):
    con = duckdb.connect()
    rows = con.execute(f"SELECT word, vector FROM '{sf001}/word_vectors.parquet'").fetchall()
    return {w: np.array(v, dtype=np.float64) for w, v in rows}


def test_embeddings_and_vocabulary(spark, sf001, vectors):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT source_row, review_id, review FROM '{sf001}/game_reviews.parquet' "
        "WHERE language = 'english' AND recommended AND review_id IS NOT NULL").fetchall()
    got = {r["source_row"]: r for r in clustering.embed_reviews(spark, sf001).collect()}
    assert set(got) == {r[0] for r in rows}
    occ, revs = {}, {}
    for source_row, _, text in rows:
        toks = py_tokens(re.sub(r"[,\t]", " ", text) if text else text)
        known = [vectors[t] for t in toks if t in vectors]
        feat = np.mean(known, axis=0) if known else np.zeros(25)
        g = got[source_row]
        assert (g["n_tokens"], g["n_known"]) == (len(toks), len(known))
        assert np.allclose(g["features"], feat, rtol=1e-9, atol=1e-12)
        for t in toks:
            occ[t] = occ.get(t, 0) + 1
        for t in set(toks):
            revs[t] = revs.get(t, 0) + 1
    vocab = {r["token"]: (r["occurrences"], r["reviews"], r["known"])
             for r in clustering.token_vocabulary(spark, sf001).collect()}
    assert vocab == {t: (occ[t], revs[t], t in vectors) for t in occ}


def _points(spark, sf001, keep_unlabelled):
    vecs = clustering.tables.word_vectors(spark, sf001)
    pts = clustering.labelled_points(clustering.tables.game_reviews(spark, sf001),
                                     clustering.tables.cluster_assignments(spark, sf001), vecs,
                                     keep_unlabelled=keep_unlabelled)
    return [(r["review_id"], np.array(r["features"]), r["label"]) for r in pts.collect()]


def test_silhouette_brute_force(spark, sf001):
    pts = _points(spark, sf001, False)
    x = np.stack([p[1] for p in pts])
    labels = np.array([p[2] for p in pts])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    s = np.zeros(len(pts))
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        s[i] = 0.0 if a == b == 0 else (b - a) / max(a, b)
    got = {r["cluster_id"]: (r["n"], r["silhouette"])
           for r in clustering.cluster_silhouette(spark, sf001).collect()}
    assert got[None][0] == len(pts) and got[None][1] == pytest.approx(s.mean(), abs=1e-9)
    for c in set(labels.tolist()):
        assert got[c][0] == (labels == c).sum()
        assert got[c][1] == pytest.approx(s[labels == c].mean(), abs=1e-9)


def test_nearest_centres_brute_force(spark, sf001):
    pts = _points(spark, sf001, True)
    labelled = [p for p in pts if p[2] is not None]
    centres = {c: np.mean([p[1] for p in labelled if p[2] == c], axis=0)
               for c in sorted({p[2] for p in labelled})}
    got = {r["review_id"]: r for r in clustering.assign_nearest_centers(spark, sf001).collect()}
    assert len(got) == len(pts)
    for rid, f, lab in pts:
        dist = {c: float(np.sqrt(((f - v) ** 2).sum())) for c, v in centres.items()}
        best = min(dist, key=lambda c: (dist[c], c))
        assert got[rid]["old_cluster_id"] == lab
        assert got[rid]["cluster_id"] == best or math.isclose(dist[got[rid]["cluster_id"]], dist[best],
                                                              rel_tol=1e-12)
        assert got[rid]["distance"] == pytest.approx(dist[best], rel=1e-9, abs=1e-12)


def test_estimates_within_bounds(spark, sf001):
    sql = scoring.SCORED_CURRENT_CTE + "SELECT app_id, review_score FROM scored"
    _, rows = duck(sf001, sql)
    scores = {}
    for app, s in rows:
        scores.setdefault(app, []).append(s)
    got = {r["app_id"]: r for r in scoring.approx_game_score_quantiles(spark, sf001).collect()}
    for app, vals in scores.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[app][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
    _, rows = duck(sf001, "SELECT app_id, count(DISTINCT author.steamid) FROM game_reviews GROUP BY app_id")
    est = {r["app_id"]: r["n_authors"]
           for r in overview.approx_distinct_authors_per_game(spark, sf001).collect()}
    for app, n in rows:
        assert abs(est[app] - n) <= 0.05 * n


def _ratio(x, m):
    return 0.0 if m == 0 else x / m


def _minmax(x, lo, hi):
    return 0.0 if hi == lo else (x - lo) / (hi - lo)


def _bin(r):
    return "1" if r <= 0.25 else "2" if r <= 0.5 else "3" if r <= 0.75 else "4"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_jobs_match_python(spark, data_root, folder):
    from decimal import ROUND_HALF_UP, Decimal

    from playscope.plans import lines
    data_dir = f"{data_root}/{folder}"
    recs = [r.asDict() for r in lines.parse_review_lines(spark, data_dir).collect()]

    def r3(x):
        exact = x if isinstance(x, Decimal) else Decimal(repr(x))
        return float(exact.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))
    kept = [r for r in recs if None not in (r["review_id"], r["app_id"], r["votes_helpful"],
                                            r["author_playtime_forever"])]
    for r in kept:
        r["s"] = (10 + 0.02 * r["author_playtime_forever"] + r["votes_helpful"]) if r["recommended"] else 0.0
    by_app = {}
    for r in kept:
        by_app.setdefault(r["app_id"], []).append(r["s"])
    want = sorted((r["review_id"], (r["review"] or "").replace("\t", " "), r["app_id"], r3(r["s"]),
                   r3(sum(Decimal(repr(v)) for v in by_app[r["app_id"]]) / len(by_app[r["app_id"]])),
                   r3(max(by_app[r["app_id"]])), len(by_app[r["app_id"]])) for r in kept)
    got = sorted(tuple(r) for r in lines.score_reviews(spark, data_dir).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[6] == w[6]
        assert g[3:6] == pytest.approx(w[3:6], abs=1e-9)

    need = ["review_id", "app_name", "author_num_games_owned", "author_num_reviews",
            "timestamp_updated", "weighted_vote_score", "comment_count", "author_playtime_at_review"]
    kept = [r for r in recs if all(r[c] is not None for c in need)]
    groups = {}
    for r in kept:
        groups.setdefault(r["app_name"], []).append(r)
    rel = []
    for name, rows in groups.items():
        mo = max(r["author_num_games_owned"] for r in rows)
        mr = max(r["author_num_reviews"] for r in rows)
        mc = max(r["comment_count"] for r in rows)
        t0, t1 = min(r["timestamp_updated"] for r in rows), max(r["timestamp_updated"] for r in rows)
        p0 = min(r["author_playtime_at_review"] for r in rows)
        p1 = max(r["author_playtime_at_review"] for r in rows)
        for r in rows:
            cls = _bin(_ratio(r["author_num_games_owned"], mo)) + _bin(_ratio(r["author_num_reviews"], mr))
            profile = "|".join([r["language"], "Positive" if r["recommended"] else "Negative", cls,
                                "Steam" if r["steam_purchase"] else "Not Steam",
                                "Free" if r["received_for_free"] else "Purchased"])
            value = (0.1 * _minmax(r["timestamp_updated"], t0, t1) + 0.3 * r["weighted_vote_score"]
                     + 0.3 * _ratio(r["comment_count"], mc)
                     + 0.3 * _minmax(r["author_playtime_at_review"], p0, p1))
            rel.append((name, r["review_id"], profile, value))
    means = {}
    for _, _, p, v in rel:
        means.setdefault(p, []).append(v)
    want = sorted((n, i, p, v, sum(means[p]) / len(means[p])) for n, i, p, v in rel)
    got = sorted(tuple(r) for r in lines.profile_relevancy(spark, data_dir).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert g[3:] == pytest.approx(w[3:], rel=1e-9, abs=1e-12)
