"""Language-independent structural features that distinguish prose from low-quality text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.words import (
    Characters,
    Words,
    ngram_hashes,
    run_starts,
    tokenize_on_whitespace,
)

_CHARACTER_CLASSES = {
    "letters": r"\p{L}\p{M}",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "sentence_ends": ".!?。",
    "commas": ",;:",
    "symbols": r"\p{S}#%&*@_/\\",
}

FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_words_per_line",
    "log_word_length",
    "short_words",
    "long_words",
    "variety",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)


def compute_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``FEATURE_NAMES`` (mostly ratios) per text, and a mask of texts with words."""
    characters = Characters(texts)
    words = tokenize_on_whitespace(texts)
    n_characters = np.diff(characters.offsets)
    starts = characters.offsets[:-1]
    text_indices = words.owners()
    n_words = np.maximum(words.counts(), 1)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    raw_lines = pc.split_pattern(texts.fill_null(""), "\n")
    lines = Words.of(raw_lines.values, raw_lines.offsets.to_numpy())
    is_nonempty = pc.binary_length(raw_lines.values).to_numpy() > 0

    def sum_by_text(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, values, len(texts))

    def duplicate_ratio(indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return (
            sum_by_text(indices)
            - sum_by_text(_count_code_occurrences(indices, codes)[0])
        ) / np.maximum(sum_by_text(indices), 1)

    term_text_indices, term_counts = _count_code_occurrences(text_indices, words.codes)
    max_term_counts = np.zeros(len(texts))
    np.maximum.at(max_term_counts, term_text_indices, term_counts.astype(float))
    trigrams = ngram_hashes(words.codes.view(np.uint64), 3).view(np.int64)
    in_same_text = text_indices[:-2] == text_indices[2:]

    features = {
        name: np.add.reduceat(characters.within(char_class), starts, dtype=np.int32)
        / n_characters
        for name, char_class in _CHARACTER_CLASSES.items()
    } | {
        "log_words": np.log(n_words),
        "log_words_per_line": np.log(n_words / lines.counts()),
        "log_word_length": np.log1p(sum_by_text(text_indices, lengths) / n_words),
        "short_words": sum_by_text(text_indices, (lengths > 1) & (lengths <= 4))
        / n_words,
        "long_words": sum_by_text(text_indices, lengths >= 12) / n_words,
        "variety": np.log1p(sum_by_text(term_text_indices)) / np.log1p(n_words),
        "commonest_word": (max_term_counts - 1) / n_words,
        "doubled_words": sum_by_text(
            text_indices, ~run_starts(words.codes) & ~run_starts(text_indices)
        )
        / n_words,
        "repeated_triples": duplicate_ratio(
            text_indices[2:][in_same_text], trigrams[in_same_text]
        ),
        "repeated_lines": duplicate_ratio(
            lines.owners()[is_nonempty], lines.codes[is_nonempty]
        ),
    }
    return (
        np.column_stack([features[name] for name in FEATURE_NAMES]),
        words.counts() > 0,
    )


def _count_code_occurrences(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and count of each distinct (text index, 32-bit code) pair."""
    pairs = np.sort(text_indices << 32 | codes & 0xFFFFFFFF)
    starts = np.flatnonzero(run_starts(pairs))
    return pairs[starts] >> 32, np.diff(starts, append=len(pairs))
