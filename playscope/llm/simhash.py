"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

Each document gets a 64-bit fingerprint. A family of bit masks is built so that
for any two fingerprints within the radius at least one mask hides all bits in
which they differ: both then fall into the same bucket of that mask's table, and
no link can be missed. Buckets hold distinct fingerprints only, and report a
spanning set of links rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.llm.components import connected_components
from playscope.llm.text import as_bytes
from playscope.session import checkpoint_dir
from playscope.sources.tables import read_table

#: Words in a shingle, seed of the shingles' hashes, and differing bits up to which fingerprints are linked.
SHINGLE_WORDS = 4
HASH_SEED = 42
RADIUS = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Capitals A-Z are folded and words end at ASCII white space. Repeated
    shingles count each time; a text of fewer words is one shingle, and one
    without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], HASH_SEED)
                       for i, j in zip(starts, (ends[min(shingle_words, len(words)) - 1:] - 1).tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    whole = len(bits) // 255 * 255  # sums of 255 bits fit a byte, which is what makes them fast
    ones = bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    ones += bits[whole:].sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


@F.arrow_udf(T.LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(text) for text in as_bytes(texts).to_pylist()], np.uint64).view(np.int64))


def covering_masks(radius: int = RADIUS, seed: int = 5) -> np.ndarray:
    """Masks of bits to compare, 2 ** (radius + 1) - 1 of them, each of about half the bits.

    Every bit position gets a random vector of radius + 1 bits, and mask v keeps
    the positions whose vector has an odd product with v. Any ``radius``
    vectors leave some v orthogonal to them all: that mask hides those bits.
    """
    vectors = np.random.default_rng(seed).integers(0, 1 << (radius + 1), 64)
    return np.array([sum(1 << bit for bit, vector in enumerate(vectors.tolist()) if (vector & v).bit_count() % 2)
                     for v in range(1, 1 << (radius + 1))], np.uint64)


def bucket_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that connect all of a bucket's distinct values that such links connect.

    Grows one group at a time and compares its members only with values not yet
    in any group, so a bucket of many close values takes few passes.
    """
    left, links = np.sort(values), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            value = queue.pop()
            near = np.bitwise_count(left ^ value) <= radius
            if near.any():
                links += [(value, other) for other in left[near]]
                queue.extend(left[near])
                left = left[~near]
    return links


def _link_buckets(masks: np.ndarray, radius: int):
    """Links of the buckets in sorted rows ``table, key, value``.

    A pair that meets in several tables is reported in the first of them only;
    its members are connected there, whichever links the other tables choose.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = [np.concatenate([old, new.to_numpy()]) for old, new in zip(rest, batch.columns)]
            table, key, value = rest
            cuts = np.flatnonzero((np.diff(table) != 0) | (np.diff(key) != 0)) + 1
            stops = np.concatenate([cuts, [len(key)]]) if batch is None else cuts
            starts = np.concatenate([[0], cuts])[:len(stops)]
            found = []
            for i, j in zip(starts[stops - starts > 1], stops[stops - starts > 1]):
                earlier = masks[:table[i]]
                found += [pair for pair in bucket_links(value[i:j].view(np.uint64), radius)
                          if not np.any((earlier & (pair[0] ^ pair[1])) == 0)]
            if found:
                pairs = np.array(found, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            done = stops[-1] if len(stops) else 0
            rest = [column[done:] for column in rest]
    return link


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` between distinct ``fingerprint`` values, connecting all that chains within ``radius`` connect."""
    masks = covering_masks(radius)
    keys = F.array([F.struct(F.lit(k).cast("long").alias("table"),
                             F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                    for k, mask in enumerate(masks.view(np.int64).tolist())])
    return (fingerprints.select("fingerprint").distinct()
            .select(F.explode(keys).alias("bucket"), "fingerprint")
            .select("bucket.table", "bucket.key", "fingerprint")
            .repartition("table", "key").sortWithinPartitions("table", "key")
            .mapInArrow(_link_buckets(masks, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Every row of ``docs`` with its fingerprint and the group it belongs to.

    Returns ``doc_id, text_hash, fingerprint`` (16 hexadecimal digits),
    ``component_id`` (smallest id that links within ``radius`` bits reach) and
    ``kept`` (true for the row of that id; of rows that share it, for one
    text). Null texts count as empty; texts without words are linked like any
    other. A null id is never the smallest unless the group has no other.
    Columns other than ``doc_id`` and ``text`` aren't read.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       _fingerprints("text").alias("fingerprint")).checkpoint()
    groups = connected_components(fingerprint_links(rows, radius))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    values = (rows.groupBy("fingerprint").agg(first.alias("first"))
              .join(groups, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    firsts = values.groupBy("component").agg(F.min("first").alias("first"))
    named = values.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")
    return rows.join(named, "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it is in."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")
