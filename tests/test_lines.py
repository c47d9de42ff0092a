"""Prepared export lines: typing, accounting and the marker filter, against a
plain Python reading of the same rules, plus awkward lines built here."""

import re

import pytest
from pyspark.sql import functions as F

from playscope.plans.lines import (drop_marker, dropped_line_counts, malformed_report, parse_lines,
                                   relevancy_lines, scored_lines, scored_text)
from playscope.schemas import FLAG_COLUMNS, FLAT_FIELDS, PREPARED_HEADER, flat_name
from playscope.sources import tables

TYPES = dict(FLAT_FIELDS)


def py_value(field, dtype_name):
    if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
        field = field[1:-1].replace('""', '"')
    if dtype_name == "LongType()":
        return int(field) if re.fullmatch(r"[+-]?[0-9]+", field) else None
    if dtype_name == "DoubleType()":
        try:
            return float(field)
        except ValueError:
            return None
    if dtype_name == "BooleanType()":
        return {"true": True, "false": False}.get(field.lower())
    return field


def py_parse(line):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split("\t")
    if line == "" or fields == PREPARED_HEADER or len(fields) != len(PREPARED_HEADER):
        return None
    return tuple(py_value(f, repr(TYPES[flat_name(n)])) for f, n in zip(fields, PREPARED_HEADER))


def py_reason(line):
    if line.endswith("\r"):
        line = line[:-1]
    fields = line.split("\t")
    if line == "":
        return "empty"
    if fields == PREPARED_HEADER:
        return "header"
    if len(fields) != len(PREPARED_HEADER):
        return "field_count"
    index = {flat_name(n): i for i, n in enumerate(PREPARED_HEADER)}
    if any(fields[index[f]] not in ("True", "False") for f in FLAG_COLUMNS):
        return "bad_flag"
    numeric = [n for n in PREPARED_HEADER if repr(TYPES[flat_name(n)]) in ("LongType()", "DoubleType()")]
    if any(fields[index[flat_name(n)]] == "" for n in numeric):
        return "missing_value"
    return "ok"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark, data_root):
    return tables.review_lines(spark, f"{data_root}/{request.param}")


def test_parse_matches_python(lines):
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in parse_lines(lines).collect()}
    want = {}
    for r in lines.collect():
        parsed = py_parse(r["line"])
        if parsed is not None:
            want[(r["file_name"], r["line_no"])] = parsed
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], nan_ok=True), k


def test_malformed_report_matches_python(lines):
    got = {(r["file_name"], r["reason"]): (r["n_lines"], r["first_line_no"])
           for r in malformed_report(lines).collect()}
    want = {}
    for r in lines.collect():
        key = (r["file_name"], py_reason(r["line"]))
        n, first = want.get(key, (0, None))
        want[key] = (n + 1, r["line_no"] if first is None else min(first, r["line_no"]))
    assert got == want


def test_drop_marker_is_case_sensitive(spark):
    rows = [("f", 1, "a\tapp_id\tb"), ("f", 2, "APP_ID here"), ("f", 3, "plain")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert [r["line_no"] for r in drop_marker(df).collect()] == [2, 3]


def _line(**over):
    values = {n: "" for n in PREPARED_HEADER}
    values.update({"": "0", "source_row": "1", "app_id": "10", "app_name": "Alpha",
                   "review_id": "5", "language": "english", "review": "good",
                   "timestamp_created": "100", "timestamp_updated": "100",
                   "recommended": "True", "votes_helpful": "2", "votes_funny": "0",
                   "weighted_vote_score": "0.5", "comment_count": "1",
                   "steam_purchase": "True", "received_for_free": "False",
                   "written_during_early_access": "False", "author.steamid": "7",
                   "author.num_games_owned": "3", "author.num_reviews": "2",
                   "author.playtime_forever": "300.0", "author.playtime_last_two_weeks": "0.0",
                   "author.playtime_at_review": "100.0", "author.last_played": "100"})
    values.update(over)
    return "\t".join(values[n] for n in PREPARED_HEADER)


def test_awkward_lines(spark):
    header = "\t".join(PREPARED_HEADER)
    ok = _line()
    rows = [header, ok, header, ok + "\r", "", "a\tb",
            "\t".join(ok.split("\t")[:20]), "\t".join(ok.split("\t")[:21]), ok + "\textra",
            _line(review='"said ""hi"", left"', recommended="TRUE"),
            _line(review_id="", review="mentions app_id"),
            _line(**{"author.playtime_forever": ""}), _line(votes_helpful="1.5")]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(rows)],
                               "file_name string, line_no long, line string")
    parsed = {r["line_no"]: r for r in parse_lines(df).collect()}
    assert sorted(parsed) == [2, 4, 10, 11, 12, 13]
    assert parsed[10]["review"] == 'said "hi", left' and parsed[10]["recommended"] is True
    assert parsed[4]["author_last_played"] == 100
    assert parsed[13]["votes_helpful"] is None
    assert dropped_line_counts(df) == {"header": 2, "empty": 1, "field_count": 4}
    scored, dropped = scored_lines(df)
    assert dropped.count() == 3                       # null review_id, playtime or votes
    out = scored_text(scored).collect()
    assert len(out) == 3
    assert out[0]["value"].split("\t")[3:] == ["18.000", "18.000", "18.000", "3"]
    broken = scored.limit(1).withColumn("review_text", F.lit("a\r\nb\rc"))
    assert scored_text(broken).first()["value"].split("\t")[1] == "a  b c"
    rel, rel_dropped = relevancy_lines(df)
    assert rel.count() == 5 and rel_dropped.count() == 1
