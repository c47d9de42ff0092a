"""What each stage of the pipeline keeps of a corpus with planted faults, and what all stages leave together."""

import tempfile

import numpy as np
import pytest

import corpus_pipeline

CLEAN, POOR, COPIES, NEAR, LEAKS = range(0, 400), range(1000, 1400), range(2000, 2020), range(3000, 3020), range(4000, 4020)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: clean ones, poor ones, copies with other spaces, copies with a changed word, and quotes of a benchmark."""
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghijklmnoprstu"), rng.integers(2, 9))) for _ in range(3000)]
    text = lambda n: [str(w) for w in rng.choice(words, n)]
    clean = [text(200) for _ in CLEAN]
    items = [" ".join(text(40)) for _ in range(5)]
    rows = [(i, " ".join(t)) for i, t in zip(CLEAN, clean)]
    rows += [(i, "$$ 11 !! %% " * int(rng.integers(20, 60)) + str(i)) for i in POOR]
    rows += [(i, " \n".join(clean[k])) for k, i in enumerate(COPIES)]
    rows += [(i, " ".join(clean[50 + k][:-1] + ["changed"])) for k, i in enumerate(NEAR)]
    rows += [(i, " ".join([*text(60), items[k % 5], *text(60)])) for k, i in enumerate(LEAKS)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs = [(i, t, "en", "web" if i % 2 else "books", len(t)) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in POOR), 0) for i, _ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def pairs_left(ids, others, first):
    """How many of each document and its copy are left."""
    return [(first + k in ids) + (other in ids) for k, other in enumerate(others)]


@pytest.mark.parametrize("stage, dropped", [
    ("quality classifier", set(POOR)),
    ("exact dedup", set(range(20))),  # the copies with more spaces are longer, so they stay
    ("decontamination", set(LEAKS)),
])
def test_a_stage_drops_what_it_is_for(spark, corpus, stage, dropped):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, corpus)
    assert kept.columns == docs.columns
    every = {r.doc_id for r in docs.collect()}
    assert every - {r.doc_id for r in kept.collect()} == dropped


def test_one_of_every_group_of_near_copies_stays(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id not between 1000 and 1399")
    ids = {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, corpus).collect()}
    assert pairs_left(ids, COPIES, 0) == [1] * 20
    # A changed word turns 4 of 197 shingles, which moves a few bits; most, not all, stay within the distance.
    assert set(pairs_left(ids, NEAR, 50)) <= {1, 2} and pairs_left(ids, NEAR, 50).count(1) >= 15
    assert set(range(100, 400)) | set(LEAKS) <= ids


def test_all_stages_leave_clean_documents(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus)
    rows = mixed.collect()
    ids = {r.doc_id for r in rows}
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert not ids & (set(POOR) | set(LEAKS)) and len(ids & set(CLEAN)) > 200
    assert max(pairs_left(ids, COPIES, 0)) == 1
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    assert all(r.text == texts[r.doc_id] for r in rows)
