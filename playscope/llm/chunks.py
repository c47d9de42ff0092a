"""Remove passages that other documents already hold, by content-defined cuts.

A gear hash over the last bytes decides where a text is cut, so the cuts move
with the content: an insertion changes the cuts around it and no others. A cut
is known by the ``PASSAGE`` bytes around it, which are compared by digest across
the corpus. Every window of ``WINDOW`` places has a cut, so a repeated passage
of at least ``PASSAGE + WINDOW - 1`` bytes always holds one with its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.llm.bitmaps import bit_map, may_hold
from playscope.llm.text import pack, unpack
from playscope.session import checkpoint_dir
from playscope.sources.tables import read_table

#: Bytes around a cut that must occur elsewhere to be removed; long enough for common phrases to stay.
PASSAGE = 100
#: Neighbouring places of which at least one is a cut. Less than this can stay at either end of a passage.
WINDOW = 48
_HALF = PASSAGE // 2
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
_DIGEST = np.dtype([("high", np.int64), ("low", np.int32)])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the sum of the gears of the last 32 bytes, each shifted left by its distance."""
    out = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        longer = out.copy()
        longer[span:] += out[:-span] << np.uint32(span)
        out = longer
    return out


def _smallest(values: np.ndarray) -> np.ndarray:
    """The smallest of every ``WINDOW`` neighbours."""
    span = 1
    while span < WINDOW:
        step = min(span, WINDOW - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end; never inside a UTF-8 character.

    Cuts are the places with the smallest hash of some window, and have half a
    passage on both sides. A text with less than a window of places is cut at
    the smallest of them.
    """
    if len(text) < PASSAGE:
        return [len(text)] if text else []
    data = np.frombuffer(text, np.uint8)
    whole = np.append(data[1:] & 0xC0 != 0x80, True)  # the next byte begins a character
    hashes = np.where(whole, gear_hashes(data) >> np.uint32(1), np.uint32(1 << 31))[_HALF - 1:len(text) - _HALF]
    if len(hashes) < WINDOW:
        cuts = hashes == hashes.min()
    else:
        margin = np.zeros(WINDOW - 1, np.uint32)
        cuts = ~_smallest(~np.concatenate((margin, _smallest(hashes), margin))) == hashes
    return [*(np.flatnonzero(cuts & whole[_HALF - 1:len(text) - _HALF]) + _HALF).tolist(), len(text)]


def passage_digests(text: bytes, ends: list[int]) -> list[bytes]:
    """Digests of the bytes around each cut; the end of the text is none."""
    return [xxhash.xxh3_128_digest(text[i - _HALF:i + _HALF])[:12] for i in ends[:-1]]


def _digest_rows(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The distinct passages ``high, low`` (parts of the digest) of each ``row, packed``.

    With ``wanted``, a map of bits, only passages whose bit is set.
    """
    for batch in batches:
        digests, counts = [], []
        for packed in batch.column(1):
            text = unpack(packed.as_py())
            distinct = set(passage_digests(text, chunk_ends(text)))
            digests.append(b"".join(distinct))
            counts.append(len(distinct))
        parts, rows = np.frombuffer(b"".join(digests), _DIGEST), np.repeat(batch.column(0).to_numpy(), counts)
        if wanted is not None:
            found = may_hold(wanted, parts["high"])
            parts, rows = parts[found], rows[found]
        yield pa.RecordBatch.from_arrays([pa.array(parts["high"]), pa.array(parts["low"]), pa.array(rows)], ["high", "low", "row"])


def drop_chunks(text: bytes, known: set[bytes]) -> tuple[bytes, int, int]:
    """The text without passages that are ``known`` or stood earlier in it, its chunks, and the runs removed."""
    ends, seen, runs = chunk_ends(text), set(known), []
    for end, digest in zip(ends, passage_digests(text, ends)):
        if digest not in seen:
            seen.add(digest)
        elif runs and end - _HALF <= runs[-1][1]:
            runs[-1][1] = end + _HALF
        else:
            runs.append([end - _HALF, end + _HALF])
    kept, last = [], 0
    for begin, end in runs:
        while text[begin] & 0xC0 == 0x80:  # only whole characters go
            begin += 1
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        kept.append(text[last:begin])
        last = end
    return b"".join([*kept, text[last:]]), len(ends), len(runs)


@F.arrow_udf(T.StructType().add("n_bytes", "long").add("n_chunks", "long").add("n_removed", "long")
             .add("n_spans", "long").add("text", "string"))
def _drop(packed: pa.Array, known: pa.Array) -> pa.Array:
    out = []
    for text, parts in zip(packed.to_pylist(), known.to_pylist()):
        text = unpack(text)
        digests = np.array([(part["high"], part["low"]) for part in parts or []], _DIGEST).tobytes()
        size = _DIGEST.itemsize
        kept, n_chunks, n_runs = drop_chunks(text, {digests[i:i + size] for i in range(0, len(digests), size)})
        out.append((len(text), n_chunks, len(text) - len(kept), n_runs, kept.decode()))
    columns = list(zip(*out)) or [[]] * 5
    return pa.StructArray.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:4]], pa.array(columns[4], pa.string())],
                                      ["n_bytes", "n_chunks", "n_removed", "n_spans", "text"])


def remove_known_chunks(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) without passages that an earlier row holds.

    The first row with a passage keeps it, in the order in which the rows are
    read; within a text the first place does. Returns ``doc_id, n_bytes,
    n_chunks, n_removed`` (bytes), ``n_spans`` (runs removed) and the remaining
    ``text``; a null text gives an empty one. Other columns aren't read.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", pack("text").alias("packed")).checkpoint()
    schema = "high long, low int, row long"
    # Counted before they are joined, so a passage in a third of all texts is one row by then.
    shared = (rows.select("row", "packed").mapInArrow(_digest_rows, schema).groupBy("high", "low")
              .agg(F.min("row").alias("first"), F.max("row").alias("last")).where("first < last").drop("last").checkpoint())
    # Most passages stand in one text only; the map keeps them from being moved for the join.
    bits = docs.sparkSession.sparkContext.broadcast(bit_map(shared, F.col("high")))
    candidates = rows.select("row", "packed").mapInArrow(lambda batches: _digest_rows(batches, bits.value), schema)
    known = (candidates.join(shared, ["high", "low"]).where("row > first")
             .groupBy("row").agg(F.collect_list(F.struct("high", "low")).alias("known")))
    return (rows.join(known, "row", "left").select("doc_id", _drop("packed", "known").alias("r"))
            .select("doc_id", "r.*"))


def documents_without_known_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    return remove_known_chunks(read_table(spark, data_dir, "documents"))
