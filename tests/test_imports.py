"""Raw exports and word vector files read as text."""

import os
import random
import tempfile

import pytest

from playscope.jobs import import_reviews
from playscope.plans.imports import EXPORT_HEADER, classified_records, import_review_export, scan_export_lines
from playscope.sources.records import quoted_records

LINES = "file_name string, line_no long, line string"


def plain_records(text):
    """Records of one file as (first line, text, is open), read character by character."""
    first = line = 1
    start, inside, field = 0, False, ""
    for k, char in enumerate(text):
        if char == '"' and inside:
            inside, field = False, "" if text[k + 1:k + 2] == '"' else "closed"
        elif char == '"' and field == "":
            inside = True
        elif char == "," and not inside:
            field = ""
        elif char == "\n":
            line += 1
            if not inside:
                yield first, text[start:k].removesuffix("\r"), False
                first, start, field = line, k + 1, ""
        elif not inside:
            field += char
    yield first, text[start:] if inside else text[start:].removesuffix("\r"), inside


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_records_match_reading_character_by_character(spark, stretch):
    rng = random.Random(stretch)
    files = {f"file{n}": "".join(rng.choices(['"', '""', "a", ",", "\n", "\r\n", 'b"c', ',"', '",', "é\r"], k=rng.randrange(90)))
             for n in range(40)}
    lines = [(name, k + 1, line) for name, text in files.items() for k, line in enumerate(text.split("\n"))]
    got = {(r.file_name, r.line_no, r.record, r.is_open)
           for r in quoted_records(spark.createDataFrame(lines, LINES).repartition(5), stretch).collect()}
    assert got == {(name, *record) for name, text in files.items() for record in plain_records(text)}


def record(text, **values):
    values = {"source_row": "1", "app_id": "10", "recommended": "True", "author.playtime_forever": "300.0", **values}
    return ",".join(text if name == "review" else values.get(name, "") for name in EXPORT_HEADER)


def test_import_keeps_texts_exact_and_broken_records_aside(spark, capsys):
    folder = tempfile.mkdtemp(prefix="export-")
    os.mkdir(f"{folder}/raw")
    good = [record('" two\r\nlines, ""quoted"" "'), record("", recommended="maybe", source_row="x"), record('""')]
    text = "\n".join([",".join(EXPORT_HEADER), good[0] + "\r", "", good[1], "a,b", good[2], ",".join(EXPORT_HEADER),
                      *[record(f'"{k}\n{k}"') for k in range(500)], record('"breaks off\nhere')])
    with open(f"{folder}/raw/part.csv", "w", newline="") as out:
        out.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # so that records lie across the blocks of a file
    try:
        assert import_reviews.main([f"{folder}/raw", f"{folder}/typed", f"{folder}/broken"]) == 0
        assert scan_export_lines(spark, f"{folder}/raw").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert '"imported": 503, "header": 2, "empty": 1, "field_count": 1, "open_quote": 1' in capsys.readouterr().out
    rows = spark.read.parquet(f"{folder}/typed").orderBy("line_no").collect()
    assert [r.line_no for r in rows[:4]] == [2, 5, 7, 9] and rows[-1].line_no == 9 + 2 * 499
    assert [r.review for r in rows[:4]] == [' two\r\nlines, "quoted" ', None, None, "0\n0"]
    assert (rows[0].recommended, rows[1].recommended, rows[1].source_row, rows[0].author_playtime_forever) == (True, None, None, 300.0)
    broken = {r.reason: r for r in spark.read.parquet(f"{folder}/broken").collect()}
    assert broken["field_count"].text == "a,b" and '"breaks off\nhere' in broken["open_quote"].text


def test_every_line_of_an_export_is_accounted_for(spark, sf001):
    lines = scan_export_lines(spark, f"{sf001}/export_lines.parquet")
    kept = import_review_export(spark, sf001)
    assert kept.columns[:3] == ["file_name", "line_no", "source_row"] and len(kept.columns) == 25
    records = classified_records(lines).selectExpr("size(split(record, '\n', -1)) as n", "reason").collect()
    assert sum(r.n for r in records) == lines.count()
    assert sum(r.reason is None for r in records) == kept.count() == kept.dropDuplicates(["file_name", "line_no"]).count()
