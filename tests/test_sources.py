"""Readers and writers on awkward files built here (all text made up)."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.plans.prepare import prepare, write_prepared
from playscope.sources.delimited import records_by_position, scan_csv, scan_tsv, typed_field
from playscope.sources.sinks import write_csv, write_keyed_table, write_text_lines
from playscope.sources.vectors import scan_word_vectors
from tests.builders import review, reviews_df


def _tmp():
    return tempfile.mkdtemp(prefix="src-")


def test_csv_keeps_quoted_multiline_text(spark):
    path = os.path.join(_tmp(), "raw.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('review_id,review,votes\n1,"line one\nline two, with ""quotes""",3\n2,plain,4\n')
    rows = scan_csv(spark, path).orderBy("review_id").collect()
    assert len(rows) == 2
    assert rows[0]["review"] == 'line one\nline two, with "quotes"' and rows[0]["votes"] == 3


def test_tsv_parts_without_header_lose_no_row(spark):
    out = os.path.join(_tmp(), "parts")
    df = spark.createDataFrame([(i, f"text {i}") for i in range(30)], "id long, t string")
    write_text_lines(df.repartition(3), ["id", "t"], out)
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 3
    back = scan_tsv(spark, out, ["id", "t"],
                    schema=T.StructType([T.StructField("id", T.LongType()),
                                         T.StructField("t", T.StringType())]))
    assert back.count() == 30


def test_quoted_tsv_reads_quotes_back(spark):
    path = os.path.join(_tmp(), "q.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('1\t"he said ""hi"""\n')
    row = scan_tsv(spark, path, ["id", "t"], quoted=True).first()
    assert row["t"] == 'he said "hi"'
    raw = scan_tsv(spark, path, ["id", "t"]).first()
    assert raw["t"] == '"he said ""hi"""'


def test_records_by_position_needs_every_offset(spark):
    widths = [19, 20, 21, 24, 25]
    lines = ["\t".join(str(i) for i in range(w)) for w in widths]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = records_by_position(df, {"app_id": (2, T.LongType()), "playtime": (20, T.DoubleType())})
    assert sorted(r["playtime"] for r in got.collect()) == [20.0, 20.0, 20.0]


def test_glove_text_and_parquet_vectors(spark):
    path = os.path.join(_tmp(), "vectors.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("good 1.0 0.0\nbad 0.0 1.0\n\n")
    got = {r["word"]: r["vector"] for r in scan_word_vectors(spark, path).collect()}
    assert got == {"good": [1.0, 0.0], "bad": [0.0, 1.0]}


def test_csv_sample_suffix_and_keyed_table(spark):
    root = _tmp()
    df = spark.createDataFrame([(1, 5.0), (1, 7.0), (2, 1.0)], "review_id long, score double")
    assert write_csv(df, os.path.join(root, "c"), sample=True).endswith("c_sample")
    write_keyed_table(df, os.path.join(root, "k"), "review_id", [F.col("score").desc()])
    rows = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "k")).collect())
    assert rows == [(1, 7.0), (2, 1.0)]


def test_only_decimal_forms_become_numbers(spark):
    texts = ["NaN", "Infinity", "5d", "1.5f", "0x1p3", "", " ", "300.0", "-1", ".5", "2e3", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in rows.select("i", typed_field(F.col("t"), T.DoubleType()).alias("v")).orderBy("i").collect()]
    assert got == [None] * 7 + [300.0, -1.0, 0.5, 2000.0, None]


def test_prepared_files_keep_outer_spaces(spark, tmp_path):
    text = '  "quoted", spaced  '
    write_prepared(prepare(reviews_df(spark, [review(review_id=1, review=text, app_name=" Alpha ")])), str(tmp_path / "out"))
    (tmp_path / "joined.tsv").write_bytes(b"".join(part.read_bytes() for part in sorted((tmp_path / "out").glob("part-*"))))
    back = (spark.read.option("sep", "\t").option("header", True).option("quote", '"').option("escape", '"')
            .csv(str(tmp_path / "joined.tsv")).first())
    assert (back["review"], back["app_name"]) == (text, " Alpha ")
