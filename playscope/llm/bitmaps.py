"""Maps of bits that tell most numbers outside a large set from those in it, so that they need not be moved for a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a map, whatever the size of the set, and those in one row while it is made.
_MAP_BITS, _BUCKET_BITS = 1 << 27, 1 << 15


def bit_map(table: DataFrame, number: Column) -> np.ndarray:
    """A map with the bits of all ``number`` set; its size is fixed, so for a huge set it lets more others through."""
    bit = number.bitwiseAND(F.lit(_MAP_BITS - 1))
    bits = np.zeros((_MAP_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    buckets = (table.groupBy(F.floor(bit / _BUCKET_BITS).alias("bucket"))
               .agg(F.bitmap_construct_agg(bit % _BUCKET_BITS).alias("bits")))
    for row in buckets.collect():  # as large as the map at most
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def may_hold(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """False for numbers that are surely not in the set."""
    bit = numbers & (_MAP_BITS - 1)
    return bits[bit >> 3] >> (bit & 7) & 1 == 1
