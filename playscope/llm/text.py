"""Text columns as flat byte arrays, so that tasks work on whole batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at once; keeps temporary arrays small whatever the batch.
BLOCK_BYTES = 2 << 20


def free_name(name: str, table: DataFrame) -> str:
    """``name`` for a new column, with underscores added while ``table`` has one of that name."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name


def as_bytes(column: pa.Array) -> pa.Array:
    """A string column as binary, nulls as empty."""
    column = column.cast(pa.large_binary())
    return pc.fill_null(column, b"") if column.null_count else column


def byte_blocks(column: pa.Array, pad: int = 0, limit: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows as ``(first row, bytes, starts)``, about ``limit`` bytes each.

    A row of its own longer than ``limit`` makes one block: texts are never cut.
    Every row is preceded by ``pad`` line feeds, and ``starts`` holds the first
    position after them for each row, then the end of the block plus ``pad``.
    """
    texts = as_bytes(column)
    ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
    first, filler = 0, b"\n" * pad
    while first < len(texts):
        base = ends[first - 1] if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
        joined = filler + filler.join(texts.slice(first, stop - first).to_pylist())
        starts = np.concatenate(([0], ends[first:stop] - base)) + pad * np.arange(1, stop - first + 2)
        yield first, np.frombuffer(joined, np.uint8), starts
        first = stop


def sums_by_row(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts``; empty rows give 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[starts[1:]] - total[starts[:-1]]


@F.arrow_udf(T.BinaryType())
def pack(texts: pa.Array) -> pa.Array:
    """Texts as compressed UTF-8 (null: empty), for jobs that keep and move them."""
    packer = zstandard.ZstdCompressor(level=1)
    return pa.array([packer.compress(text) for text in as_bytes(texts).to_pylist()], pa.binary())


def unpack(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)
