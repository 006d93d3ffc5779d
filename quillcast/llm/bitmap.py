"""A fixed-size bitmap of 64-bit keys that lets tasks drop most rows before a join.

Its 2 MB do not depend on the data.  A set bit may belong to several keys, so it only
spares work; the join that follows decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """The bitmap of the long column ``key``."""
    words = (keys.select(F.expr(f"key & {BITS - 1}").alias("bit")).groupBy(F.expr("bit div 32").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("mask")))
    bits = np.zeros(BITS // 32, dtype="<u4")
    for word, mask in words.toLocalIterator():
        bits[word] = mask & 0xFFFFFFFF
    return bits.view(np.uint8)


def in_bitmap(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit ``keys`` have their bit set."""
    at = keys & (BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
