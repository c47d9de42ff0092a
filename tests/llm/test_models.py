import hashlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from playscope.llm.chat import RewritesHistory, escape, format_conversations, instruction_template, render, unescape
from playscope.llm.decontaminate import EDIT_SHARE, PASSAGE, find_quotes, index_items, quoted_items
from playscope.llm.language import document_languages, fit_languages, identify_languages
from playscope.llm.mixing import mix_sources
from playscope.llm.quality import document_quality, fit_quality, isotonic, quality_chance
from playscope.llm.warc import BadArchive, mark_revisits, read_archives, read_records, record_bytes, write_archives
from playscope.session import scratch_path
from tests.llm.conftest import ODD


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = document_languages(spark, sf001).where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_rows(spark, docs):
    labelled = docs([(i, text) for i in range(20) for text in ("the cat and the dog",)]).withColumn("lang", F.lit("en"))
    trees = fit_languages(labelled)
    got = identify_languages(docs(ODD).withColumnRenamed("score", "other"), trees).collect()
    assert len(got) == len(ODD)
    assert all(r.lang_pred == ("en" if any(c.isalpha() for c in r.text or "") else "und") for r in got)
    assert fit_languages(labelled.where("false")) is None
    assert {r.lang_pred for r in identify_languages(docs(ODD), None).collect()} == {"und"}


def test_every_language_is_learned(docs):
    rng = np.random.default_rng(4)
    words = {f"l{k:02}": ["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(8)] for k in range(70)}
    text = lambda lang: " ".join(rng.choice(words[lang], 30))
    # The languages that come last by name have the fewest rows.
    rows = [(i, text(lang), lang) for k, lang in enumerate(words) for i in range(3 if k < 64 else 2)]
    trees = fit_languages(docs(rows).withColumnRenamed("source", "lang"))
    got = identify_languages(docs([(0, text(lang), lang) for lang in words]).drop("score"), trees).collect()
    assert [r.lang_pred for r in got] == [r.source for r in got] == list(words)


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_without_labels_accepts_all(docs):
    assert {r[0] for r in docs(ODD).select(quality_chance(F.col("text"), None)).collect()} == {1.0}


def test_quality_fits_odd_rows_and_repeated_labels(spark, docs):
    rows = [(i, "plain words of a text. " * 5 if i % 2 else "$$ 11 !! " * 9, "s") for i in range(400)] * 2
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] * 2 + [(1, None), (None, 1), (3, 7)], "doc_id long, quality int")
    model = fit_quality(docs(rows + [(None, None, None), (900, "", None)]), labels)
    bad, good = model.predict(pa.array(["$$ 11 !! " * 9, "plain words of a text. " * 5]))
    assert bad < 0.1 and good > 0.9
    assert fit_quality(docs(rows), labels.where("quality = 1")) is None
    assert fit_quality(docs([]), labels) is None


def test_isotonic_steps_never_fall():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=400)
    labels = (rng.random(400) < 1 / (1 + np.exp(-2 * scores))).astype(float)
    at, chances = isotonic(scores, labels, np.ones(400))
    assert np.all(np.diff(at) > 0) and np.all(np.diff(chances) >= 0) and 0 < chances[0] < chances[-1] < 1


def test_isotonic_chances_follow_weights_of_any_size():
    scores, labels = np.zeros(4), np.array([1.0, 0, 0, 0])
    for scale in (1, 1e9):
        assert isotonic(scores, labels, scale * np.array([3.0, 1, 1, 1]))[1] == pytest.approx([0.5])


def test_mix_reaches_the_weights(docs):
    rows = [(i, "x" * 50, "big" if i % 4 else "small") for i in range(8000)] + [(9000, None, None), (9001, "", "empty")]
    mixed = mix_sources(docs(rows), {"big": 1, "small": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 4000) < 250 and abs(counts["small"] - 4000) < 250
    assert mixed.columns == [*docs([]).columns, "copy"]
    again = mix_sources(docs(rows), {"big": 1, "small": 1})
    assert mixed.exceptAll(again).count() == 0
    assert mix_sources(docs([])).count() == 0


def test_large_rates_follow_their_distribution(docs):
    rows = [(i, "x" * 9, "rare") for i in range(1500)] + [(9999, "y" * 9 * 300_000, "common")]
    table = docs(rows).withColumn("copy", F.lit("kept"))
    mixed = mix_sources(table, {"rare": 1})  # every rare text about 201 times
    assert mixed.columns == [*table.columns, "copy_"] and mixed.where("copy != 'kept'").count() == 0
    counts = np.array([r["count"] for r in mixed.groupBy("doc_id").count().collect()])
    assert len(counts) == 1500 and abs(counts.mean() - 201) < 2 and 0.85 < counts.var() / counts.mean() < 1.15


def test_leaks_are_found_through_small_edits(spark, docs):
    rng = np.random.default_rng(2)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    item, other = text(40), text(40)
    edited = item[:60] + "Z" + item[61:120] + item[122:]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "short"), (None, item)], "item_id long, text string")
    rows = [(1, text(50) + " " + item + " " + text(50)), (2, text(30) + edited.upper()), (3, text(300)),
            (4, item[:60] + text(60)), (5, None), (6, "")]
    for block_bytes in (100, 1 << 20):
        got = docs(rows).select("doc_id", quoted_items(F.col("text"), benchmark, block_bytes).alias("items")).collect()
        assert {r.doc_id: r["items"] for r in got} == {1: [7], 2: [7], 3: [], 4: [], 5: [], 6: []}
    assert docs(rows).select(quoted_items(F.col("text"), benchmark.where("false")).alias("i")).where("size(i) > 0").count() == 0


def random_text(rng, n):
    return bytes(rng.choice(list(b"abcdefgh"), n).astype(np.uint8))


def quotes(texts, index, **options):
    data, starts = np.frombuffer(b"\0".join([*texts, b""]), np.uint8), np.cumsum([0, *[len(text) + 1 for text in texts]])
    return {tuple(row) for row in find_quotes(data, starts, index, **options).tolist()}


def test_leaks_are_the_same_when_counted_in_pieces():
    rng = np.random.default_rng(3)
    shared = random_text(rng, 60)  # wording that every item has
    items = [random_text(rng, 70) + shared + random_text(rng, 70) for _ in range(50)]
    index = index_items(list(enumerate(items)))
    texts = [random_text(rng, 150) + shared * 5 + items[7][90:] + random_text(rng, 90), shared * 9, items[30][:81] + random_text(rng, 40)]
    whole = quotes(texts, index)
    assert whole == {(0, 7), (2, 30)}
    for matches in (1, 500, 5000):
        assert quotes(texts, index, matches=matches) == whole


def fewest_edits(pattern, text):
    """Edits between a pattern and the part of a text that is most like it."""
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(pattern):
        row = [i + 1]
        for j, b in enumerate(text):
            row.append(min(cost[j] + (a != b), cost[j + 1] + 1, row[j] + 1))
        cost = row
    return min(cost)


def test_quotes_are_found_wherever_they_begin():
    rng = np.random.default_rng(4)
    item, other = random_text(rng, 600), random_text(rng, 300)
    index = index_items([(1, item), (2, other)])
    exact = [random_text(rng, 60) + item[k:k + PASSAGE] + random_text(rng, 60) for k in range(600 - PASSAGE + 1)]
    assert quotes(exact, index) == {(row, 0) for row in range(len(exact))}
    short = [random_text(rng, 60) + b"i" + item[k:k + 70] + b"i" + random_text(rng, 60) for k in range(0, 530, 9)]
    assert quotes(short, index) == set()
    budget, edited = int(PASSAGE * EDIT_SHARE), []
    for k in range(0, 520, 4):
        quote = bytearray(item[k:k + PASSAGE])
        for place in sorted(rng.choice(PASSAGE, rng.integers(1, budget + 3), replace=False), reverse=True):
            quote[place:place + int(rng.integers(0, 2))] = b"z" * int(rng.integers(0, 2))
        edited.append(b"ii" + bytes(quote) + b"ii")
    near = {(row, 0) for row, text in enumerate(edited)
            if min(fewest_edits(item[k:k + PASSAGE], text) for k in range(max(0, 4 * row - 6), min(520, 4 * row + 6) + 1)) <= budget}
    assert 20 < len(near) < len(edited) and quotes(edited, index) == near


# Made up: texts that look like the template's marks, whole, broken and escaped.
@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\/s>", "[\\\\INST]", "<s", "\\<s>", "", "[TURN][/SYS]"])
def test_escapes_are_reversible_and_leave_no_marks(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]", "[TURN]", "[/SYS]"))


def test_conversations_give_back_their_turns(spark):
    rows = [(1, 1, "assistant", "</s> hi"), (1, 0, "user", None), (1, 2, None, "x"), (None, 0, "user", "q"), (2, None, "system", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [(t.role, unescape(r.formatted[t.text_start:t.text_end]), t.learned) for t in r.turns]
           for r in format_conversations(table).collect()}
    assert got == {1: [("user", "", False), ("assistant", "</s> hi", True), ("", "x", False)],
                   None: [("user", "q", False)], 2: [("system", "", False)]}


def test_templates_that_rewrite_history_are_caught():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    assert render(turns, instruction_template)[0] == instruction_template(turns)
    with pytest.raises(RewritesHistory):
        render(turns, lambda t: f"{len(t)} turns" + instruction_template(t))


def test_archives_give_back_their_pages(spark):
    page = "<p>" + "same" * 50
    rows = [(3, "u", page), (1, "a\r\nb", page), (2, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = scratch_path(spark, "warc-test")
    written = write_archives(mark_revisits(pages), folder)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode())
                 for r in read_archives(spark, folder, written).collect())
    n = len(page)
    assert got == [("<urn:page:1>", "response", None, n, page), ("<urn:page:2>", "response", None, 5, "short"),
                   ("<urn:page:3>", "revisit", "<urn:page:1>", n, None), ("<urn:page:4>", "response", None, 5, "short"),
                   ("<urn:page:5>", "response", None, 0, ""), ("<urn:page:None>", "revisit", "<urn:page:1>", n, None)]


def test_damaged_archives_are_refused():
    record = record_bytes(1, "u", b"body", hashlib.sha256(b"body").hexdigest(), None, False, "2020-01-01T00:00:00Z")
    pack = zstandard.ZstdCompressor().compress
    assert [r["payload"] for r in read_records(pack(record) + pack(record))] == [b"body", b"body"]
    # Corrupted on purpose: a changed payload, a missing end, a cut frame.
    for damaged in (pack(record.replace(b"body", b"bodY")), pack(record[:-2]), pack(record)[:-3]):
        with pytest.raises(BadArchive):
            list(read_records(damaged))
