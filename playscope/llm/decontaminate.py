"""Find quotes from benchmark texts in documents, allowing for small edits.

A quote counts if it holds a stretch of ``PASSAGE`` characters of an item,
wherever that begins, or the whole of a shorter item. By the q-gram lemma, a
region within ``k`` edits of a stretch of ``m`` characters shares at least
``m - q + 1 - k * q`` of its q-grams, all on nearly the same diagonal. Shared
q-grams are counted for each item in overlapping bands of diagonals; where a
band reaches the bound within the length of a stretch, the stretches around
are verified by an alignment confined to the band.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playscope.llm.text import as_bytes
from playscope.sources.tables import read_table

#: Length of a q-gram and of the stretch that makes a quote, in normalised bytes: about 100 characters as written.
Q = 12
PASSAGE = 80
#: Shortest benchmark text that is searched for, and the share of edits allowed in a passage.
SHORTEST = 30
EDIT_SHARE = 0.06
#: Bytes of benchmark text searched for at once; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 4 << 20
#: Bytes of document text compared at once.
TEXT_BYTES = 1 << 20
#: Pairs of places with a common q-gram that are counted at once, and stretches aligned at once.
MATCHES = 1 << 20
STRETCHES = 1 << 14

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_DROPPED = bytes(b for b in range(128) if not chr(b).isalnum())
_TABLE_BITS = 22


def normalise(text: bytes) -> bytes:
    """Without case (A-Z), white space, punctuation and control characters."""
    return text.translate(_LOWER, _DROPPED)


def _codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes that start at each position."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    four = data[:-3].astype(np.uint64)
    for k in (1, 2, 3):
        four |= data[k:len(data) - 3 + k].astype(np.uint64) << np.uint64(8 * k)
    n, out = len(data) - Q + 1, np.zeros(len(data) - Q + 1, np.uint64)
    for k, odd in zip(range(0, Q, 4), (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)):
        out += four[k:k + n] * np.uint64(odd)
    return out ^ (out >> np.uint64(31))


@dataclass
class ItemIndex:
    """Some benchmark texts, one after the other, and where each q-gram occurs in them."""

    items: np.ndarray      # id of each item
    data: np.ndarray       # their bytes
    starts: np.ndarray     # where each begins, then the end of the last
    codes: np.ndarray      # sorted distinct q-gram hashes
    first: np.ndarray      # of each hash, the first of its places
    places: np.ndarray     # positions in data
    present: np.ndarray    # whether any q-gram has these low bits

    @property
    def sizes(self) -> np.ndarray:
        """Length of the stretches of each item."""
        return np.minimum(np.diff(self.starts), PASSAGE)

    @property
    def edits(self) -> np.ndarray:
        return np.floor(self.sizes * EDIT_SHARE).astype(np.int64)

    @property
    def bounds(self) -> np.ndarray:
        """Q-grams that a region within the edit budget shares at least."""
        return np.maximum(1, self.sizes - Q + 1 - self.edits * Q)


def index_items(items: Iterable[tuple[int, bytes]]) -> ItemIndex | None:
    """An index of ``(item id, normalised text)``; None if all are shorter than ``SHORTEST``."""
    items = [(item, text) for item, text in items if len(text) >= SHORTEST]
    if not items:
        return None
    starts = np.cumsum([0, *[len(text) for _, text in items]])
    data = np.frombuffer(b"".join(text for _, text in items), np.uint8)
    codes = _codes(data)
    places = np.arange(len(codes))
    whole = places + Q <= starts[np.searchsorted(starts, places, side="right")]  # not across two items
    codes, places = codes[whole], places[whole]
    order = np.argsort(codes, kind="stable")
    distinct, first = np.unique(codes[order], return_index=True)
    present = np.zeros(1 << _TABLE_BITS, bool)
    present[(distinct & np.uint64(len(present) - 1)).astype(np.int64)] = True
    return ItemIndex(np.array([item for item, _ in items]), data, starts, distinct, np.append(first, len(codes)), places[order], present)


def _align(patterns: np.ndarray, sizes: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each pattern into some part of its region within the band.

    Row i of a region's band starts at its i-th byte; unused pattern bytes cost nothing.
    """
    width = regions.shape[1] - patterns.shape[1] + 1
    steps = np.arange(width)
    cost = np.zeros((len(patterns), width), np.int64)
    for i in range(patterns.shape[1]):
        change = cost + (regions[:, i:i + width] != patterns[:, i:i + 1])
        change[:, :-1] = np.minimum(change[:, :-1], cost[:, 1:] + 1)
        change = np.minimum.accumulate(change - steps, axis=1) + steps
        cost = np.where((i < sizes)[:, None], change, cost)
    return cost.min(1)


def find_quotes(data: np.ndarray, starts: np.ndarray, index: ItemIndex, matches: int = MATCHES) -> np.ndarray:
    """Distinct rows ``(text, item)`` for the texts between ``starts`` of ``data`` that quote an item, both as numbers."""
    none = np.zeros((0, 2), np.int64)
    codes = _codes(data)
    hits = np.flatnonzero(index.present[(codes & np.uint64(len(index.present) - 1)).astype(np.int64)])
    # A region as long as the longest passage and its edits must hold the least bound of hits.
    least, reach = int(index.bounds.min()), PASSAGE + int(index.edits.max())
    if len(hits) < least:
        return none
    dense = np.flatnonzero(hits[least - 1:] - hits[:len(hits) - least + 1] <= reach)
    cover = np.zeros(len(hits) + 1, np.int64)
    np.add.at(cover, dense, 1)
    np.add.at(cover, dense + least, -1)
    hits = hits[np.cumsum(cover[:-1]) > 0]
    at = np.minimum(np.searchsorted(index.codes, codes[hits]), len(index.codes) - 1)
    same = index.codes[at] == codes[hits]
    hits, at = hits[same], at[same]
    count = index.first[at + 1] - index.first[at]
    # Wording that many items share matches them all wherever it occurs. Such stretches are counted piece
    # by piece; pieces overlap by more than a region, so each region lies whole in one of them.
    total, first, found = np.concatenate(([0], np.cumsum(count))), 0, [none]
    while first < len(hits):
        stop = max(int(np.searchsorted(total, total[first] + matches, side="right")) - 1,
                   int(np.searchsorted(hits, hits[first] + 4 * reach)))
        found.append(_verified(data, starts, index, hits[first:stop], at[first:stop]))
        first = stop if stop == len(hits) else int(np.searchsorted(hits, hits[stop] - 2 * reach))
    return np.unique(np.concatenate(found), axis=0)


def _verified(data: np.ndarray, starts: np.ndarray, index: ItemIndex, hits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The quotes found around ``hits``, positions in ``data`` of the q-grams numbered ``at``."""
    sizes, edits, bounds = index.sizes, index.edits, index.bounds
    count = index.first[at + 1] - index.first[at]
    place = index.places[np.repeat(index.first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())]
    hits = np.repeat(hits, count)
    item = np.searchsorted(index.starts, place, side="right") - 1
    text = np.searchsorted(starts, hits, side="right") - 1
    diagonal = hits - place + len(index.data)
    # Bands are two budgets wide and start one budget apart, so edits never carry a region out of both.
    band = int(edits.max()) + 1
    keys = np.concatenate([np.stack([text, item, diagonal // band - shift, place, hits], 1) for shift in (0, 1)])
    keys = keys[np.lexsort((keys[:, 4], keys[:, 2], keys[:, 1], keys[:, 0]))]
    # Where a band begins to hold enough q-grams for a stretch of its item.
    last = np.arange(len(keys)) + bounds[keys[:, 1]] - 1
    end = keys[np.minimum(last, len(keys) - 1)]
    near = end[:, 4] - keys[:, 4] <= (sizes + edits)[keys[:, 1]] - Q
    found = keys[(last < len(keys)) & (end[:, :3] == keys[:, :3]).all(1) & near][:, :4]
    # An exact quote begins with its first q-gram, so that stretch is tried first for every item.
    _, once = np.unique(found[:, :2], axis=0, return_index=True)
    good = _quoted(data, starts, index, found[once], band)
    left = found[~np.isin(found[:, 0] * len(sizes) + found[:, 1], good[:, 0] * len(sizes) + good[:, 1])]
    # Edits can hide the q-grams before the first one that is shared.
    hidden = np.arange(int(edits.max()) * Q + 1)
    rest = [good]
    for k in range(0, len(left), max(1, STRETCHES // len(hidden))):
        block = np.repeat(left[k:k + max(1, STRETCHES // len(hidden))], len(hidden), axis=0)
        block[:, 3] -= np.tile(hidden, len(block) // len(hidden))
        rest.append(_quoted(data, starts, index, block, band))
    return np.concatenate(rest)


def _quoted(data: np.ndarray, starts: np.ndarray, index: ItemIndex, found: np.ndarray, band: int) -> np.ndarray:
    """Those ``(text, item)`` of the rows ``(text, item, lane, place)`` whose stretch at ``place`` is within its budget."""
    item = found[:, 1]
    size = index.sizes[item]
    place = np.clip(found[:, 3], index.starts[item], index.starts[item + 1] - size)
    found = np.unique(np.column_stack([found[:, :3], place]), axis=0)
    text, item, lane, place = found.T
    size = index.sizes[item]
    patterns = index.data[np.minimum(place[:, None] + np.arange(PASSAGE), len(index.data) - 1)]
    regions = (lane * band - len(index.data) - band + place)[:, None] + np.arange(PASSAGE + 4 * band)
    inside = (regions >= starts[text][:, None]) & (regions < starts[text + 1][:, None])
    regions = np.where(inside, data[np.clip(regions, 0, len(data) - 1)], 1)
    return found[_align(patterns, size, regions) <= index.edits[item]][:, :2]


def leaked_items(texts: pa.Array, index: ItemIndex) -> list[list[int]]:
    """For each text, the ids of benchmark items of which it holds a quote."""
    out: list[set[int]] = [set() for _ in range(len(texts))]
    block: list[bytes] = []
    size = 0

    def search(stop: int) -> None:
        starts = np.concatenate(([0], np.cumsum([len(text) for text in block])))
        found = find_quotes(np.frombuffer(b"".join(block), np.uint8), starts, index)
        for row, item in zip((found[:, 0] + stop - len(block)).tolist(), found[:, 1]):
            out[row].add(int(index.items[item]))

    for row, text in enumerate(as_bytes(texts)):
        block.append(normalise(text.as_py()) + b"\0")
        size += len(block[-1])
        if size >= TEXT_BYTES or row == len(texts) - 1:
            search(row + 1)
            block, size = [], 0
    return [sorted(items) for items in out]


@lru_cache(maxsize=2)
def _block_index(items: tuple[tuple[int, bytes], ...]) -> ItemIndex | None:
    return index_items(items)


def quoted_items(text: Column, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Column:
    """The sorted ids of the benchmark items (``item_id, text``) that a text quotes.

    The benchmark is searched for in blocks of about ``block_bytes``. Workers
    hold its texts, but the indexes of two blocks at most (about 30 times the size
    of a block each), so a large benchmark costs time, not memory. Items that are
    null or have fewer than ``SHORTEST`` letters and digits are never found; null
    and empty texts quote nothing.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // block_bytes)
    context, blocks = benchmark.sparkSession.sparkContext, []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        blocks.append(context.broadcast(tuple((r["item_id"], normalise(r["text"].encode())) for r in rows)))
    if not blocks:
        return F.array().cast("array<long>")

    @F.arrow_udf("array<long>")
    def search(texts: pa.Array) -> pa.Array:
        found: list[set[int]] = [set() for _ in range(len(texts))]
        for block in blocks:
            index = _block_index(block.value)
            if index is not None:
                for known, items in zip(found, leaked_items(texts, index)):
                    known.update(items)
        return pa.array([sorted(items) for items in found], pa.list_(pa.int64()))

    return search(text)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items that it quotes."""
    items = quoted_items(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return (read_table(spark, data_dir, "documents").select("doc_id", items.alias("item_ids"))
            .select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids"))
