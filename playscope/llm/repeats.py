"""Remove byte strings that occur more than once anywhere in a corpus, using suffix arrays.

Every string of ``LENGTH`` bytes is keyed by the smallest hash among the grams
inside it, so equal strings get equal keys wherever they stand, and neighbouring
strings mostly share one. A run of strings with one key is a segment. Segments
whose key occurs only once can't repeat anything; the others meet by key, one
copy of each distinct segment, and a suffix array of their texts tells exactly
which strings occur elsewhere. Where the segments of a key are too many for one
array, their strings are counted by digest instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.llm.bitmaps import bit_map, may_hold
from playscope.llm.suffixes import permuted_common_prefixes, suffix_array
from playscope.llm.text import byte_blocks, pack, unpack
from playscope.session import checkpoint_dir, scratch_path
from playscope.sources.tables import read_table

#: Length of the strings that are compared, and of the grams that give them their key.
LENGTH = 200
GRAM = 64
_WINDOW = LENGTH - GRAM + 1
#: Bytes of segments in one suffix array. Segments of a key share one, or none if they have more.
ARRAY_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _smallest(values: np.ndarray) -> np.ndarray:
    """The smallest of every ``_WINDOW`` neighbours: running minima from both ends of blocks of that size."""
    n = len(values)
    blocks = np.append(values, np.full(-n % _WINDOW, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, _WINDOW)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, 1).ravel()
    return np.minimum(ahead[:n - _WINDOW + 1], behind[_WINDOW - 1:n])


def string_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of the ``LENGTH`` bytes from each position on, and a hash of the gram at each position."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    n = len(data) - GRAM + 1
    marks = np.random.default_rng(3).integers(0, 1 << 63, 256, dtype=np.uint64)
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(marks[data] * powers)))
    grams = (sums[GRAM:] - sums[:n]) * np.cumprod(np.full(n, pow(_BASE, -1, 1 << 64), np.uint64))
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(29)
    return _smallest(grams), grams


def _holds_twins(keys: np.ndarray, grams: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the gram that gave a segment its key may stand in it twice, so that it can repeat a string itself."""
    margin = np.full(_WINDOW - 1, np.iinfo(np.uint64).max, np.uint64)
    chosen = np.flatnonzero(~_smallest(np.concatenate((margin, ~keys, margin))) == grams)
    twins = np.concatenate(([0], np.cumsum(np.diff(grams[chosen]) == 0), [0]))
    first = np.searchsorted(chosen, begin)
    last = np.searchsorted(chosen, end + _WINDOW - 2, side="right") - 1
    return twins[np.maximum(last, first)] > twins[first]


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so that few texts are unpacked at once."""
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments ``key, digest, row, start, strings, twins`` of rows ``row, packed``."""
    for batch in chain.from_iterable(_slices(batch) for batch in batches):
        rows = batch.column(0).to_numpy()
        texts = pa.array([unpack(text) for text in batch.column(1).to_pylist()], pa.large_binary())
        for first, data, starts in byte_blocks(texts):
            keys, grams = string_keys(data)
            inside = np.zeros(len(keys) + 1, bool)
            fits = np.minimum(np.maximum(starts[1:] - LENGTH + 1, starts[:-1]), len(keys))
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.minimum(starts[:-1], len(keys)), 1)
            np.add.at(change, fits, -1)
            inside[:-1] = np.cumsum(change)[:len(keys)] > 0
            turn = np.ones(len(keys) + 1, bool)
            turn[1:-1] = (keys[1:] != keys[:-1]) | (inside[1:-1] != inside[:-2])
            turn[np.minimum(starts, len(keys))] = True
            begin = np.flatnonzero(turn)
            end = np.append(begin[1:], len(keys))
            begin, end = begin[inside[begin]], end[inside[begin]]
            if not len(begin):
                continue
            text, digest = data.tobytes(), xxhash.xxh3_64_intdigest
            digests = np.array([digest(text[i:j]) for i, j in zip(begin.tolist(), (end + LENGTH - 1).tolist())],
                               np.uint64)
            at = np.searchsorted(starts, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[begin].view(np.int64)), pa.array(digests.view(np.int64)), pa.array(rows[first + at]),
                 pa.array((begin - starts[at]).astype(np.int32)), pa.array((end - begin).astype(np.int32)),
                 pa.array(_holds_twins(keys, grams, begin, end))],
                ["key", "digest", "row", "start", "strings", "twins"])


_SEGMENT = (T.StructType().add("key", "long").add("digest", "long").add("row", "long")
            .add("start", "integer").add("strings", "integer").add("twins", "boolean"))


def runs_of(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    step = np.diff(np.concatenate(([0], marked.astype(np.int8), [0])))
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def repeated_strings(segments: list[bytes], copies: np.ndarray) -> list[list[int]]:
    """For each segment, runs ``[from, to, ...]`` of starts whose ``LENGTH`` bytes occur again.

    ``copies`` says how often each segment stands in the corpus.
    """
    # Bytes move up by one, so that 0 ends a segment; UTF-8 has no byte 255.
    text = np.frombuffer(b"\xff".join(segments) + b"\xff", np.uint8) + np.uint8(1)
    order = suffix_array(text)
    shared = permuted_common_prefixes(text, order)
    sizes = np.array([len(segment) + 1 for segment in segments])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(segments)), sizes)
    room = ends[owner] - 1 - np.arange(len(text)) >= LENGTH
    again = (shared >= LENGTH) & room
    repeated = again | ((copies[owner] > 1) & room)
    repeated[order[:-1][again[order[1:]]]] = True  # the neighbour that it is shared with
    out = []
    for end, size in zip(ends, sizes):
        begin, stop = runs_of(repeated[end - size:end])
        out.append(np.column_stack([begin, stop]).ravel().tolist())
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts of segments ``key, digest, copies, text`` sorted by key."""
    waiting: list[tuple] = []
    size = 0

    def settle(ready: list[tuple]) -> pa.RecordBatch:
        spans = repeated_strings([row[3] for row in ready], np.array([row[2] for row in ready]))
        found = [(row[0], row[1], span) for row, span in zip(ready, spans) if span]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[0] for row in found], pa.int64()), pa.array([row[1] for row in found], pa.int64()),
             pa.array([row[2] for row in found], pa.list_(pa.int32()))], ["key", "digest", "spans"])

    for row in chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns]) for batch in batches):
        if size >= ARRAY_BYTES and row[0] != waiting[-1][0]:
            yield settle(waiting)
            waiting, size = [], 0
        waiting.append(row)
        size += len(row[3])
    if waiting:
        yield settle(waiting)


def _digest_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the segments ``cut`` from each ``packed`` text: its digest, its segment and its place there."""
    for batch in chain.from_iterable(_slices(batch, 16) for batch in batches):
        for packed, cut in zip(batch.column(0), batch.column(1).to_pylist()):
            text = unpack(packed.as_py())
            for segment in cut:
                begin, n = segment["start"], segment["strings"]
                for first in range(begin, begin + n, 1 << 16):
                    places = range(first, min(first + (1 << 16), begin + n))
                    digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(text[i:i + LENGTH]) for i in places), np.int64)
                    same = {name: pa.array(np.full(len(places), segment[name])) for name in ("key", "digest", "copies")}
                    yield pa.RecordBatch.from_pydict({
                        "high": digests[::2], "low": digests[1::2], **same,
                        "place": np.arange(first - begin, first - begin + len(places), dtype=np.int32)})


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _as_runs(places: pa.Array) -> pa.Array:
    """Runs ``[from, to, ...]`` of sorted places."""
    out = []
    for row in places:
        row = row.values.to_numpy()
        breaks = np.flatnonzero(np.diff(row) != 1)
        out.append(np.column_stack([row[np.append(0, breaks + 1)], row[np.append(breaks, len(row) - 1)] + 1]).ravel())
    return pa.array(out, pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _segment_texts(packed: pa.Array, starts: pa.Array, strings: pa.Array) -> pa.Array:
    out = []
    for text, begin, count in zip(packed.to_pylist(), starts.to_pylist(), strings.to_pylist()):
        text = unpack(text)
        out.append([text[i:i + n + LENGTH - 1] for i, n in zip(begin, count)])
    return pa.array(out, pa.list_(pa.binary()))


@F.arrow_udf(T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
             .add("kept_sha256", "string").add("kept", "binary"))
def _remove(packed: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
    out = []
    for text, begin, end in zip(packed.to_pylist(), begins.to_pylist(), ends.to_pylist()):
        text, n_spans, n_bytes = unpack(text), 0, 0
        n_bytes = len(text)
        if begin:
            change = np.zeros(n_bytes + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, np.array(end) + LENGTH - 1, -1)
            covered = np.cumsum(change[:-1]) > 0
            n_spans = len(runs_of(covered)[0])
            text = np.frombuffer(text, np.uint8)[~covered].tobytes()
        out.append({"n_bytes": n_bytes, "n_removed": n_bytes - len(text), "n_spans": n_spans,
                    "kept_sha256": hashlib.sha256(text).hexdigest(), "kept": text})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                    ("kept_sha256", pa.string()), ("kept", pa.binary())]))


def _written(table: DataFrame, name: str) -> DataFrame:
    """``table`` from a file of its own, so that it is computed once and its joins can split hot keys."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _meeting_segments(segments: DataFrame) -> DataFrame:
    """The segments whose key occurs again or that may repeat a string themselves."""
    # Counted before they are joined, so a key that a third of all texts have is one row by then.
    keys = _written(segments.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("twins").alias("twins"))
                    .where("n > 1 or twins").select("key"), "keys")
    # Most keys occur once; the map keeps their segments from being moved for the join.
    bits = segments.sparkSession.sparkContext.broadcast(bit_map(keys, F.col("key")))

    @F.arrow_udf("boolean")
    def may_meet(key: pa.Array) -> pa.Array:
        return pa.array(may_hold(bits.value, key.to_numpy()))

    return segments.drop("twins").where(may_meet("key")).join(keys, "key", "left_semi")


def _cut_from(distinct: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``packed`` texts with the list ``cut`` of the ``distinct`` segments to be taken from each."""
    parts = F.struct("key", "digest", "copies", "at.start", "at.strings")
    return distinct.groupBy("at.row").agg(F.collect_list(parts).alias("cut")).join(rows.select("row", "packed"), "row")


def _spans_by_digest(distinct: DataFrame, rows: DataFrame) -> DataFrame:
    """``key, digest, spans`` like ``_compare``, by counting the digests of all strings."""
    strings = _written(_cut_from(distinct, rows).select("packed", "cut").mapInArrow(
        _digest_strings, "high long, low long, key long, digest long, copies long, place int"), "strings")
    again = _written(strings.groupBy("high", "low").agg(F.sum("copies").alias("n")).where("n > 1").drop("n"), "repeated")
    return (strings.join(again, ["high", "low"], "left_semi").groupBy("key", "digest")
            .agg(_as_runs(F.sort_array(F.collect_list("place"))).alias("spans")))


def remove_repeats(docs: DataFrame, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) without the bytes of strings that occur again.

    A byte goes if some ``LENGTH``-byte string over it also starts at another
    place, in the same document or another, judged on the texts as given.
    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs removed),
    ``kept_sha256`` and ``kept``, the remaining bytes, which may end inside a
    character. Null texts count as empty; every copy of a repeated row loses
    its text. Other columns aren't read. No suffix array holds much more than
    ``array_bytes``, which changes how strings are compared but no result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", pack("text").alias("packed")).checkpoint()
    met = _written(_meeting_segments(_written(rows.select("row", "packed").mapInArrow(_cut, _SEGMENT), "segments")), "met")
    distinct = _written(met.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("copies"),
                                                         F.min(F.struct("row", "start", "strings")).alias("at")), "distinct")
    crowded = _written(distinct.groupBy("key").agg(F.sum(F.col("at.strings") + LENGTH).alias("size"))
                       .where(F.col("size") > array_bytes).select("key"), "crowded")
    some = not crowded.isEmpty()
    texts = (_cut_from(distinct.join(crowded, "key", "left_anti") if some else distinct, rows)
             .select(F.explode(F.arrays_zip("cut", _segment_texts("packed", "cut.start", "cut.strings").alias("text"))).alias("s"))
             .select("s.cut.key", "s.cut.digest", "s.cut.copies", "s.text"))
    spans = (texts.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_compare, "key long, digest long, spans array<int>"))
    if some:
        spans = spans.union(_spans_by_digest(distinct.join(crowded, "key", "left_semi"), rows))
    removed = (met.join(spans, ["key", "digest"])
               .select("row", F.transform("spans", lambda at: at + F.col("start")).alias("spans"))
               .groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    begins = F.filter("spans", lambda _, k: k % 2 == 0)
    ends = F.filter("spans", lambda _, k: k % 2 == 1)
    # Joined with the same columns as above, so that the texts are dealt out by row only once.
    return (rows.select("row", "doc_id").join(removed, "row", "left").join(rows.select("row", "packed"), "row")
            .select("doc_id", _remove("packed", begins, ends).alias("r")).select("doc_id", "r.*"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings that occur again in the corpus."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
