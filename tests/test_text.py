"""Tokenizers and text cleaning on worked examples and against Python's Unicode rules."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from playscope.functions.text import analyzed_terms, blank_separators, distinct_terms, embedding_tokens
from playscope.functions.text import strip_control_chars
from playscope.plans.clustering import tokenized
from playscope.sources import tables

CASES = [
    ("Café NIÑO, don't 10/10 a mp3player", ["cafe", "nino", "don", "mp", "player"],
     ["café", "niño", "don't", "10", "a", "mp3player"]),
    ("_hidden snake_case Straße", ["snake_case", "straße"], ["_hidden", "snake_case", "straße"]),
    ("abcdefghijklmno abcdefghijklmnop", ["abcdefghijklmno"],
     ["abcdefghijklmno", "abcdefghijklmnop"]),
    (None, [], []),
    ("", [], []),
    ("   \t ", [], []),
]


@pytest.mark.parametrize("text,tokens,terms", CASES)
def test_tokenizers(spark, text, tokens, terms):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(embedding_tokens("t").alias("a"), distinct_terms("t").alias("b")).first()
    assert row["a"] == tokens
    assert row["b"] == terms


def test_decomposed_accents_and_cjk(spark):
    # "cafe" followed by U+0301 is a decomposed "café"
    df = spark.createDataFrame([("cafe\u0301 ø ł 漢字ひらがな e.g. it's end.",)], "t string")
    row = df.select(embedding_tokens("t").alias("a"), analyzed_terms("t").alias("b")).first()
    assert row["a"] == ["cafe", "漢字ひらかな", "it", "end"]
    assert row["b"] == ["cafe\u0301", "ø", "ł", "漢", "字", "ひ", "ら", "が", "な", "e.g", "it's",
                        "end"]


def test_cleaning(spark):
    df = spark.createDataFrame([("a\nb\tc\r", "x,y\tz")], "a string, b string")
    row = df.select(strip_control_chars("a").alias("a"), blank_separators("b").alias("b")).first()
    assert row["a"] == "abc"
    assert row["b"] == "x y z"
    assert df.select(strip_control_chars(F.lit(None).cast("string"))).first()[0] is None


def python_tokens(text):
    """Python tokens: lower, decompose and drop combining marks, runs of word
    characters that are not decimal digits, 2 to 15 long, not starting with '_'."""
    if not text:
        return []
    low = unicodedata.normalize("NFD", text.lower())
    low = unicodedata.normalize("NFC", "".join(c for c in low if unicodedata.category(c) != "Mn"))
    runs = re.findall(r"(?:(?!\d)\w)+", low)
    return [t for t in runs if 2 <= len(t) <= 15 and not t.startswith("_")]


def test_tokens_match_python_rules(spark, sf001):
    reviews = tables.game_reviews(spark, sf001)
    got = {r["source_row"]: r["tokens"] for r in tokenized(reviews).collect()}
    texts = {r["source_row"]: r["review"] for r in reviews.select("source_row", "review").collect()}
    bad = [s for s, t in texts.items() if got[s] != python_tokens(t)]
    assert not bad, [(s, texts[s], got[s], python_tokens(texts[s])) for s in bad[:3]]


def test_terms_never_start_with_a_combining_mark(spark):
    texts = ["Café NIÑO, don't 10/10 a mp3player ❤️", "❤️great \u0301x e\u0301a", "か\u3099a", "\ufe0f"]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string")
    got = {r.k: r.terms for r in rows.select("k", analyzed_terms("text").alias("terms")).collect()}
    assert got == {0: ["café", "niño", "don't", "10", "10", "a", "mp3player"], 1: ["great", "x", "e\u0301a"], 2: ["か", "a"], 3: []}
