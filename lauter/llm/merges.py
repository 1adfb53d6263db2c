"""Vectorized byte-pair encoding (BPE) merges over batches of words."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from lauter.llm.words import make_list_array, lengths_to_offsets


class Merges:
    def __init__(self, token_ids: Mapping[str, int], pairs: Sequence[Sequence[str]]):
        self._pairs = pd.Index(
            [token_ids[left] << 32 | token_ids[right] for left, right in pairs], "int64"
        )
        self._results = np.array(
            [token_ids[left + right] for left, right in pairs], np.int64
        )

    def apply(self, words: pa.ListArray) -> pa.ListArray:
        """Merge the lowest-ranked token pair in each word, leftmost first, until no merge applies.

        Words of equal length are processed as a matrix. Each step shortens its rows by one token,
        so they can be stacked with the words of the next shorter length.
        """
        tokens = words.flatten().to_numpy().copy()
        lengths = words.value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        output_mask = np.zeros(len(tokens), bool)
        max_length = lengths.max(initial=0)
        word_indices, matrix = np.zeros(0, np.intp), np.zeros((0, max_length), np.int64)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            word_indices = np.append(word_indices, new_indices)
            matrix = np.vstack([matrix, tokens[offsets[new_indices, None] + columns]])

            # Pairs with no merge rule get rank -1, which sorts last when viewed as unsigned.
            ranks = np.full(matrix.shape, -1)
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            rank = ranks[np.arange(len(word_indices)), merge_pos]

            output_positions = offsets[word_indices[rank < 0], None] + columns
            tokens[output_positions], output_mask[output_positions] = (
                matrix[rank < 0],
                True,
            )
            word_indices, matrix, merge_pos, rank = (
                values[rank >= 0] for values in (word_indices, matrix, merge_pos, rank)
            )
            matrix[np.arange(len(word_indices)), merge_pos] = self._results[rank]
            matrix = matrix[columns != merge_pos[:, None] + 1].reshape(
                len(word_indices), width - 1
            )
        return make_list_array(
            lengths_to_offsets(output_mask)[offsets], tokens[output_mask]
        )
