"""Pack tokenized documents into training sequences of one length with little padding.

Whole sequences are cut off long documents first; what is left of each is at
most one sequence long. The lengths of these rests are counted, and the counts
are packed, not the documents: longest first, each length goes to the pack that
is filled least. A pattern of lengths stands for all sequences packed alike, so
the plan stays small however many documents there are. Documents find their
place by their rank among those of the same length.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playscope.llm.text import unpack
from playscope.session import scratch_path
from playscope.sources.tables import read_table

#: Tokens in a sequence.
SIZE = 1024
#: Padding that a pack may keep. Emptier packs are joined end to end and cut anew.
SLACK = 8
#: Id that ends every document.
END = 0

_ID = np.dtype("<u4")
#: How byte-level vocabularies of this kind split text before they look for tokens.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from its lines of ``base64 token, rank``; the mark for the end of a text has the next free id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


def tokenize(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for each of ``docs``: little-endian 32-bit ids, compressed, with ``END`` after the last.

    ``tokenizer`` is a vocabulary file that every executor can open. Null texts
    are empty.
    """
    @F.arrow_udf(T.StructType().add("n_tokens", "long").add("ids", "binary"))
    def encode(texts: pa.Array) -> pa.Array:
        encoding, packer = load_tokenizer(tokenizer), zstandard.ZstdCompressor(level=1)
        n_tokens, packed = [], []
        for text in texts:
            ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype(_ID)
            n_tokens.append(len(ids))
            packed.append(packer.compress(ids.tobytes()))
        return pa.StructArray.from_arrays([pa.array(n_tokens, pa.int64()), pa.array(packed, pa.binary())], ["n_tokens", "ids"])

    return docs.select("doc_id", encode("text").alias("tokens")).select("doc_id", "tokens.*")


def pack_lengths(histogram: dict[int, int], size: int = SIZE, slack: int = SLACK) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of every length, shortest pack first.

    Returns runs ``(length, first, end, position, stride)``: the piece of that
    length with rank ``r`` from ``first`` to before ``end`` begins at token
    ``position + stride * (r - first)`` of all sequences joined. Runs don't
    overlap, and all but the last sequence miss at most ``slack`` tokens.
    """
    # Packs of one pattern by the room they have: [number of packs, [(length, rank in the first pack, offset)]].
    packs: dict[int, list] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            room = max(packs, default=0)
            if room < length:
                room = size
                packs[room].append([-(-(total - rank) // (size // length)), []])
            count, pieces = packs[room].pop()
            taken = min(count, total - rank)
            if taken < count:
                packs[room].append([count - taken, [(n, first + taken, offset) for n, first, offset in pieces]])
            elif not packs[room]:
                del packs[room]
            packs[room - length].append([taken, [*pieces, (length, rank, size - room)]])
            rank += taken
    runs, position = [], 0
    for room in sorted(packs):
        stride = size if room <= slack else size - room
        for count, pieces in packs[room]:
            runs += [(length, first, first + count, position + offset, stride) for length, first, offset in pieces]
            position += count * stride
    return runs


_PIECE = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "position")])
_PIECES = T.ArrayType(T.StructType([*_PIECE.fields, T.StructField("ids", T.BinaryType())]))
_PIECES_ARROW = pa.list_(pa.struct([*[(name, pa.int64()) for name in _PIECE.names], ("ids", pa.binary())]))


@F.arrow_udf(_PIECES)
def _cut(documents: pa.Array, pieces: pa.Array) -> pa.Array:
    """Every document's pieces with their ids."""
    def cut(packed: bytes, spans: list[dict]) -> list[dict]:
        ids = unpack(packed)
        return [{**span, "ids": ids[_ID.itemsize * span["start"]:_ID.itemsize * (span["start"] + span["length"])]}
                for span in spans]
    return pa.array([cut(packed.as_py(), spans.as_py()) for packed, spans in zip(documents, pieces)], _PIECES_ARROW)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SIZE) -> DataFrame:
    """Pieces of ``docs`` in sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the
    document's tokens, its ``ids`` (little-endian 32-bit), the document's
    ``doc_tokens``, the ``sequence_id`` from 0 and the ``offset`` there. Every
    token lies in one piece, and sequences have no gaps before their end. Null
    and empty texts have the end token alone; repeated rows are packed one by
    one. Columns other than ``doc_id`` and ``text`` aren't read.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "tokens")
    tokenize(docs, tokenizer).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    tokens = spark.read.parquet(path)  # rows keep their numbers, and texts are tokenized once

    whole, rest = F.floor(F.col("n_tokens") / size), F.col("n_tokens") % size
    parts = F.array(F.struct(F.lit(size).cast("long").alias("length"), whole.alias("n"), F.lit(0).cast("long").alias("start")),
                    F.struct(rest.alias("length"), F.lit(1).cast("long").alias("n"), (whole * size).alias("start")))
    # A row's number begins with that of the task that wrote it.
    lengths = (tokens.select("row", F.shiftright("row", 33).alias("task"), F.inline(parts)).where("length > 0 and n > 0"))
    counts = lengths.groupBy("task", "length").agg(F.sum("n").alias("n")).checkpoint()
    histogram = dict(counts.groupBy("length").agg(F.sum("n")).collect())  # at most ``size`` rows
    runs = spark.createDataFrame(pack_lengths(histogram, size),
                                 "length long, first long, end long, position long, stride long")

    # Ranks by task and then within it, so that a common length is never numbered by one task.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("task", "length").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (lengths.withColumn("rank", F.coalesce(F.sum("n").over(within), F.lit(0))).join(earlier, ["task", "length"])
              .select("row", "length", "start", F.posexplode(F.array_repeat(F.lit(0), F.col("n").cast("int"))).alias("k", "_"),
                      (F.col("rank") + F.col("earlier") + F.col("k")).alias("rank")))
    placed = (ranked.join(F.broadcast(runs), "length").where("rank >= first and rank < end")
              .select("row", (F.col("start") + F.col("k") * size).alias("start"), "length",
                      (F.col("position") + F.col("stride") * (F.col("rank") - F.col("first"))).alias("position")))
    room = size - F.col("position") % size
    first = F.struct("start", F.least("length", room).alias("length"), "position")
    second = F.struct((F.col("start") + room).alias("start"), (F.col("length") - room).alias("length"),
                      (F.col("position") + room).alias("position"))
    pieces = (placed.select("row", F.explode(F.when(F.col("length") > room, F.array(first, second)).otherwise(F.array(first)))
                            .alias("piece")).groupBy("row").agg(F.collect_list("piece").alias("pieces")))
    return (tokens.join(pieces, "row").select("doc_id", "n_tokens", F.explode(_cut("ids", "pieces")).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "piece.ids", F.col("n_tokens").alias("doc_tokens"),
                    F.floor(F.col("piece.position") / size).alias("sequence_id"),
                    (F.col("piece.position") % size).alias("offset")))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed, with a checksum of each piece's ids; the tokenizer is by default one of ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return (pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
