"""A Bloom filter over 64-bit hashes, built with Spark and used to prefilter keys before a join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS_PER_SLOT = 4

# A key's low bits select four bits within a slot; its remaining high bits select the slot.
_BIT_SHIFTS = (0, 6, 12, 18)
_SLOT_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """Membership test with no false negatives. The false positive rate grows as it fills up."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, max_bytes: int) -> BloomFilter:
        """Build a filter from the ``key`` column of ``df``."""
        n_slots = max(min(df.count() // _KEYS_PER_SLOT, max_bytes // 8), 1)
        bits = [
            F.expr(f"shiftleft(1L, int(shiftright(key, {shift}) & 63))")
            for shift in _BIT_SHIFTS
        ]
        mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
        slot = F.pmod(F.shiftright("key", _SLOT_SHIFT), F.lit(n_slots)).alias("slot")
        slot_masks = df.groupBy(slot).agg(F.bit_or(mask).alias("mask")).toArrow()
        slots = np.zeros(n_slots, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy()
        return cls(slots)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or, (1 << ((keys >> shift) & 63) for shift in _BIT_SHIFTS)
        )
        return (self.slots[(keys >> _SLOT_SHIFT) % len(self.slots)] & masks) == masks
