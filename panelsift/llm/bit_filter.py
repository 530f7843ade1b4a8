"""A bitmap of fixed size that tells which keys cannot be in a set.

A large table is often joined with keys that match only a few of its rows.
Testing the bitmap first keeps most other rows out of the shuffle.  The bitmap
has the same size however many keys it holds: as it fills up, more rows pass
that match nothing, and the join that follows drops them.  It never turns away
a row that matches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that one ``bitmap_construct_agg`` result holds.
_SEGMENT_BITS = 32768


class BitFilter:
    """The bits of a key set, shared with all executors as a broadcast variable."""

    def __init__(self, keys: DataFrame, column: str, log2_bits: int = 26, marks: int = 1) -> None:
        """``column`` holds 64-bit hashes, null ones are left out; each sets ``marks`` bits, 1 to 3.

        More marks let fewer other keys pass as long as the bitmap is sparse.
        """
        self.mask, self.shifts = (1 << log2_bits) - 1, [0, 18, 36][:marks]
        places = F.array(*(F.shiftrightunsigned(column, s).bitwiseAND(F.lit(self.mask)) for s in self.shifts))
        place = F.col("place")
        segments = (
            keys.where(F.col(column).isNotNull())
            .select(F.explode(places).alias("place"))
            .groupBy(F.shiftright(place, 15).cast("int").alias("segment"))
            .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(_SEGMENT_BITS - 1))).alias("bits"))
        )
        bits = np.zeros((1 << log2_bits) // 8, np.uint8)
        for row in segments.toLocalIterator():
            start = row.segment * (_SEGMENT_BITS // 8)
            bits[start : start + len(row.bits)] = np.frombuffer(bytes(row.bits), np.uint8)
        self._bits = keys.sparkSession.sparkContext.broadcast(bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each 64-bit hash, False if it is certainly not in the set."""
        hashes, held = hashes.view(np.uint64), np.ones(len(hashes), bool)
        for shift in self.shifts:
            place = (hashes >> np.uint64(shift)) & np.uint64(self.mask)
            byte = self._bits.value[(place >> np.uint64(3)).view(np.int64)]
            held &= (byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return held
