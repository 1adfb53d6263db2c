"""A blocked Bloom filter, built with Spark and probed inside tasks.

Based on Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007). A key
sets one bit in each of the eight words of a single 64-byte block, so a probe reads one cache line.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 64
MAX_BYTES = 32 * 2**20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    blocks: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, max_bytes: int = MAX_BYTES) -> "BloomFilter":
        """Build a filter from a single column of 64-bit hashes, which may contain duplicates.

        The size is capped at ``max_bytes``. Additional keys only raise the false positive rate.
        """
        keys = hashes.toDF("key").dropna()
        (n_keys,) = keys.agg(F.approx_count_distinct("key")).first()
        n_bytes = min(n_keys * BITS_PER_KEY // 8, max_bytes)
        # Use an odd block count so that every bit of the hash affects the block index.
        n_blocks = max(n_bytes // _BLOCK_BYTES - 1, 0) | 1
        word_exprs = [
            F.expr(
                f"bit_or(shiftleft(1L, int(shiftright(key, {6 * word}) & 63))) AS word_{word}"
            )
            for word in range(_WORDS_PER_BLOCK)
        ]
        populated_blocks = (
            keys.groupBy(F.pmod("key", F.lit(n_blocks))).agg(*word_exprs).toArrow()
        )
        block_ids, *columns = (column.to_numpy() for column in populated_blocks.columns)
        blocks = np.zeros((n_blocks, _WORDS_PER_BLOCK), np.int64)
        blocks[block_ids] = np.column_stack(columns)
        return cls(blocks)

    def possible_hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in the filter, with no false negatives."""
        hashes = hashes.view(np.int64)
        hits = np.arange(len(hashes))
        block_ids = hashes % len(self.blocks)
        for word in range(_WORDS_PER_BLOCK):
            bit_offsets = (hashes >> 6 * word) & 63
            matches = np.flatnonzero((self.blocks[block_ids, word] >> bit_offsets) & 1)
            hits = hits[matches]
            block_ids = block_ids[matches]
            hashes = hashes[matches]
        return hits
