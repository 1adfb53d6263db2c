"""Convert texts to sets of hashed word shingles and to signatures that similar sets must share."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.llm.rtree import group_counts
from lauter.llm.words import (
    ngram_hashes,
    run_starts,
    mix64,
    slice_by_size,
    tokenize_on_whitespace,
    make_struct_array,
)

# The low bits of a signature store its level: the set was split into 2**level buckets.
_LEVEL_MASK = 31

# At a common level, similar sets share more than one signature per this many buckets.
_SHARED_SAMPLE_INTERVAL = 8


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity on shingles of ``words`` words, with a match threshold of ``percent``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    size becomes a single shingle, and one without words has none. Shingles are compared by 64-bit
    hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity is from 1 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = tokenize_on_whitespace(texts)
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, self.words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.words:
                yield ngram_hashes(hashes[start:end], max(end - start, 1))
            else:
                shingles = np.sort(ngrams[start : end - self.words + 1])
                yield shingles[run_starts(shingles)]

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in self.sets(texts)], pa.binary()
        )

    def digests(self, texts: pa.Array) -> pa.Array:
        """Return the size and 128-bit digest of each text's shingle set."""
        sets = list(self.sets(texts))
        return make_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        )

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return hashes of the contents of a set's largest buckets.

        Similar sets differ in few shingles, so many of their buckets are identical. Each set emits
        as many signatures as buckets can differ, plus ``count_droppable_signatures``, plus one. Two
        similar sets therefore share more signatures than can be dropped. The smaller set determines
        the bucket count for a pair, so a set also emits signatures at the levels of smaller matches.
        """
        size = len(shingles)
        if not size:
            return shingles
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        min_match_size = -(-size * self.percent // 100)
        level_signatures = []
        for level in range(self._level(min_match_size), self._level(size) + 1):
            counts = group_counts(shingles, level)
            max_differences = min(
                self._most_differences(size), 2 * len(counts) // 3 - 1
            )
            n_signatures = max_differences + len(counts) // _SHARED_SAMPLE_INTERVAL + 1
            sort_keys = ~np.minimum(counts, 255).astype(np.uint8)
            top_buckets = np.argsort(sort_keys, kind="stable")[:n_signatures]
            ends = np.cumsum(counts)[top_buckets]
            checksums = (
                prefix_sums[ends]
                - prefix_sums[ends - counts[top_buckets]]
                + top_buckets.view(np.uint64)
            )
            level_signatures.append(
                mix64(checksums) & ~np.uint64(_LEVEL_MASK) | np.uint64(level)
            )
        return np.concatenate(level_signatures)

    def signature_rows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of (doc_id, signature, echo).

        ``echo`` flags duplicates within a batch: null for a unique signature, false for the first
        occurrence of a repeated signature and true for the remaining occurrences.
        """
        for batch in batches:
            texts = batch["text"]
            chunks = (
                self.sets(texts[rows])
                for rows in slice_by_size(pc.binary_length(texts))
            )
            doc_signatures = [
                self.signatures(shingles) for sets in chunks for shingles in sets
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, doc_signatures))
            )
            signatures = np.concatenate(doc_signatures).view(np.int64)
            order = np.argsort(signatures)
            is_first = run_starts(signatures[order])
            is_duplicate = np.empty_like(is_first)
            is_unique = np.empty_like(is_first)
            is_duplicate[order], is_unique[order] = ~is_first, is_first & np.roll(
                is_first, -1
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "signature": signatures,
                    "echo": pa.array(is_duplicate, mask=is_unique),
                }
            )

    def _most_differences(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent

    def _level(self, smaller_size: int) -> int:
        """Return a level with enough buckets that at least a third match between similar sets."""
        n_buckets = -(-3 * (self._most_differences(smaller_size) + 1) // 2)
        return (n_buckets - 1).bit_length()


def signature_level(signature: Column) -> Column:
    return signature.bitwiseAND(_LEVEL_MASK)


def count_droppable_signatures(signature: Column) -> Column:
    """Return how many signatures a set can drop at this signature's level without missing a match."""
    return F.floor(F.pow(2, signature_level(signature)) / _SHARED_SAMPLE_INTERVAL)
