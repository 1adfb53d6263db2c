"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its character n-grams and its entry in a hashed lexicon. Learned
transitions resolve short and ambiguous words from context. Each document has only one label, so
the CRF is trained on passages from different documents spliced into code-switched sequences.

The CRF only discriminates between the trained languages. Whether a word belongs to any of them is
determined by the fraction of its character trigrams seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.corpus import balanced_sample
from lauter.llm.crf import Chains
from lauter.llm.words import (
    Characters,
    Words,
    tokenize_lexical,
    make_list_array,
    ngram_hashes,
    lengths_to_offsets,
    map_text_column,
    run_starts,
    make_struct_array,
)

UNDETERMINED = "und"

# Upper limits on labelled training rows, passages per row and words per passage. Passages are
# spaced evenly across each text.
TRAINING_ROWS = 4000
PASSAGES_PER_ROW = 4
PASSAGE_WORDS = 24

# Reject a text if no language accounts for this fraction of its words. Bilingual texts still pass.
MIN_SCORE = 0.4

# A word counts as known if at least this fraction of its character trigrams was seen in training.
MIN_TRIGRAM_COVERAGE = 0.5

_LETTERS = r"\p{L}\p{M}"
_FEATURE_BITS = 18
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_STEPS = 80
_PASSAGES_PER_STEP = 256
_PASSAGES_PER_CHAIN = 8
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.5

_RESULT_SCHEMA = "lang string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF model for language identification.

    ``weights`` is indexed by (language, hashed feature) and ``transitions`` by (language, next
    language). ``trigrams`` holds the trigram hashes seen in training. ``coverage`` is each
    language's expected fraction of known words in unseen text, which is low if data was scarce.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    trigrams: np.ndarray
    coverage: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Identify a text's language, returning a struct of ``lang``, ``score`` and ``spans``.

        ``lang`` is the language with the largest expected fraction of the words, with ties broken
        alphabetically, and ``score`` is that fraction. ``spans`` are runs of words with the same
        most likely language, as zero-based offsets with ``end`` exclusive. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return map_text_column(
            self.label_texts, F.when(_has_letter(text), F.concat(text)), _RESULT_SCHEMA
        )

    def accepts(self, text: Column | str, min_score: float = MIN_SCORE) -> Column:
        """Check whether a text is in one of the trained languages.

        One language must account for at least ``min_score`` of the words, both overall and when
        counting only known words, normalized by its ``coverage``. A model with no languages
        accepts any text that contains a letter.
        """
        if not self.languages:
            return _has_letter(text)
        valid_text = F.when(_has_letter(text), F.concat(text))
        return map_text_column(self._known_shares, valid_text, "double") >= min_score

    def label_texts(self, texts: pa.Array) -> pa.Array:
        lang_codes = pa.array([*self.languages, UNDETERMINED], pa.string())
        valid_texts = texts if self.languages else pa.nulls(len(texts), texts.type)
        words = tokenize_lexical(valid_texts, _LETTERS)
        text_indices = words.owners()
        scores = np.zeros((len(lang_codes), len(texts)))
        labels = text_indices
        if len(text_indices):
            marginals = self._chains(words, list(_extract_features(words))).marginals()
            labels = marginals.argmax(axis=0)
            for lang_index, probs in enumerate(marginals):
                scores[lang_index] = np.bincount(text_indices, probs, len(texts))
        scores = (scores / np.maximum(words.counts(), 1)).round(6)
        best_labels = np.where(
            words.counts() > 0, scores.argmax(axis=0), len(self.languages)
        )

        starts = np.flatnonzero(run_starts(labels) | run_starts(text_indices))
        ends = np.append(starts, len(text_indices))[1:]
        text_starts = words.offsets[text_indices[starts]]
        spans = make_struct_array(
            lang=lang_codes.take(labels[starts]),
            start=starts - text_starts,
            end=ends - text_starts,
        )
        spans_by_text = make_list_array(np.searchsorted(starts, words.offsets), spans)
        return make_struct_array(
            lang=lang_codes.take(best_labels),
            score=scores.max(axis=0),
            spans=spans_by_text,
        )

    def _known_shares(self, texts: pa.Array) -> pa.Array:
        words = tokenize_lexical(texts, _LETTERS)
        best_counts = np.zeros(len(texts))
        text_indices = words.owners()
        if len(text_indices):
            is_known = _has_trigram_coverage(words, self.trigrams)
            marginals = self._chains(words, list(_extract_features(words))).marginals()
            for probs, coverage in zip(marginals, self.coverage):
                expected_counts = np.bincount(text_indices, probs, len(texts))
                known_counts = (
                    np.bincount(text_indices, probs * is_known, len(texts)) / coverage
                )
                best_counts = np.maximum(
                    best_counts, np.minimum(expected_counts, known_counts)
                )
        return pa.array((best_counts / np.maximum(words.counts(), 1)).round(6))

    def _chains(
        self, words: Words, features: list[tuple[np.ndarray, np.ndarray]]
    ) -> Chains:
        scores = np.zeros((len(self.languages), len(words.vocabulary)))
        for vocab_indices, buckets in features:
            for lang_scores, weights in zip(scores, self.weights):
                lang_scores += np.bincount(
                    vocab_indices, weights.take(buckets), len(lang_scores)
                )
        emissions = scores.take(words.codes, axis=1)
        return Chains.solve(emissions, self.transitions, run_starts(words.owners()))

    def gradients(
        self, words: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the weights and the transitions."""
        features = list(_extract_features(words))
        chains = self._chains(words, features)
        one_hot = np.eye(len(self.languages))[:, labels]
        vocab_indices, buckets = map(np.concatenate, zip(*features))
        weight_gradients = [
            np.bincount(
                buckets,
                np.bincount(words.codes, residual)[vocab_indices],
                1 << _FEATURE_BITS,
            )
            for residual in one_hot - chains.marginals()
        ]
        next_positions = np.flatnonzero(~chains.first)
        observed = one_hot[:, next_positions - 1] @ one_hot[:, next_positions].T
        return (
            np.array(weight_gradients, np.float32),
            observed - chains.expected_transitions(),
        )


def fit_language_model(docs: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``max_rows`` documents, balanced by language.

    Rows with a null id, text or language are dropped, and duplicate rows count once.
    """
    sample = balanced_sample(
        docs, docs.select("doc_id", F.col("lang").alias("label")), max_rows
    )
    passages_col = map_text_column(
        _extract_passages, "text", "array<array<string>>"
    ).alias("passages")
    table = sample.select("doc_id", "label", passages_col).toArrow().sort_by("doc_id")
    passages = pc.list_flatten(table["passages"]).combine_chunks()
    lang_codes = (
        table["label"].take(pc.list_parent_indices(table["passages"])).to_numpy()
    )
    languages, labels = np.unique(lang_codes, return_inverse=True)

    n_langs = len(languages)
    weights = np.zeros((n_langs, 1 << _FEATURE_BITS), np.float32)
    model = LanguageModel(
        tuple(languages),
        weights,
        np.zeros((n_langs, n_langs)),
        *_fit_trigram_coverage(passages, labels)
    )
    parameters = model.weights, model.transitions
    # AdaGrad: each parameter's step size decays with its accumulated squared gradients.
    accumulators = [np.full_like(param, 0.1) for param in parameters]
    for batch in _generate_code_switched_batches(passages, labels) if n_langs else ():
        gradients = model.gradients(*batch)
        learning_rates = (_LEARNING_RATE, _TRANSITION_LEARNING_RATE)
        for param, gradient, accumulator, rate in zip(
            parameters, gradients, accumulators, learning_rates
        ):
            accumulator += gradient**2
            param += rate * gradient / np.sqrt(accumulator)
    return model


def _has_letter(text: Column | str) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def _hash_trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and centred trigram hash for each letter in the vocabulary."""
    characters = Characters(words.vocabulary)
    code_points = np.pad(characters.points, 1, constant_values=ord("\n"))
    vocab_indices = np.repeat(
        np.arange(len(words.vocabulary)), np.diff(characters.offsets)
    )
    is_letter = characters.points != ord("\n")
    return (
        vocab_indices[is_letter],
        ngram_hashes(code_points.view(np.uint64), 3)[is_letter],
    )


def _has_trigram_coverage(words: Words, known_trigrams: np.ndarray) -> np.ndarray:
    """Flag words with at least ``MIN_TRIGRAM_COVERAGE`` of their trigrams in ``known_trigrams``."""
    vocab_indices, hashes = _hash_trigrams(words)
    hits = pc.is_in(pa.array(hashes), pa.array(known_trigrams)).to_numpy(
        zero_copy_only=False
    )
    return (
        np.bincount(vocab_indices, hits)
        >= MIN_TRIGRAM_COVERAGE * np.bincount(vocab_indices)
    )[words.codes]


def _fit_trigram_coverage(
    passages: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passages' distinct trigram hashes and the estimated coverage per language.

    As in Good-Turing estimation, singleton trigrams are a proxy for unseen trigrams in new text.
    """
    if not len(passages):
        return np.zeros(0, np.uint64), np.zeros(0)
    words = Words.of(
        passages.flatten(), lengths_to_offsets(passages.value_lengths().to_numpy())
    )
    vocab_indices, hashes = _hash_trigrams(words)
    trigrams, codes = np.unique(hashes, return_inverse=True)
    repeated_trigrams = trigrams[
        np.bincount(codes, np.bincount(words.codes)[vocab_indices]) > 1
    ]
    word_labels = labels[words.owners()]
    n_known = np.bincount(word_labels, _has_trigram_coverage(words, repeated_trigrams))
    return trigrams, (n_known + 1) / (np.bincount(word_labels) + 1)


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (vocabulary indices, feature hash buckets) for each feature type."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)

    # Newlines mark both boundaries of every word, so affixes are the n-grams that include one.
    characters = Characters(words.vocabulary)
    code_points = np.pad(
        characters.points, (1, _LONGEST_AFFIX), constant_values=ord("\n")
    )
    starts = characters.offsets[:-1]
    ends = characters.offsets[1:] + 1
    vocab_indices = np.arange(len(starts))
    char_to_vocab = np.repeat(vocab_indices, ends - starts - 1)
    remaining_chars = ends[char_to_vocab] - np.arange(len(char_to_vocab))
    for length in range(1, _LONGEST_AFFIX + 2):
        ngrams = ngram_hashes(code_points.view(np.uint64), length)
        if length <= _LONGEST_NGRAM:
            valid_indices = np.flatnonzero(remaining_chars >= length)
            yield char_to_vocab[valid_indices], to_buckets(ngrams[valid_indices])
        else:
            valid_indices = vocab_indices[ends - starts >= length]
            yield valid_indices, to_buckets(ngrams[starts[valid_indices]])
            yield valid_indices, to_buckets(ngrams[ends[valid_indices] - length])
    yield vocab_indices, to_buckets(words.vocabulary_hashes())


def _extract_passages(texts: pa.Array) -> pa.Array:
    words = tokenize_lexical(texts, _LETTERS)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)

    def sample_passages(codes: np.ndarray) -> list[list[str]]:
        stride = max(-(-len(codes) // PASSAGES_PER_ROW), PASSAGE_WORDS)
        starts = range(0, len(codes), stride)
        return [
            vocabulary[codes[start : start + PASSAGE_WORDS]].tolist()
            for start in starts
        ]

    passages_by_text = map(sample_passages, np.split(words.codes, words.offsets[1:-1]))
    return pa.array(passages_by_text, pa.list_(pa.list_(pa.string())))


def _generate_code_switched_batches(
    passages: pa.Array, labels: np.ndarray
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield batches of sequences spliced from random passage slices, with per-word labels."""
    rng = np.random.default_rng(0)
    offsets = passages.offsets.to_numpy()
    for _ in range(_STEPS):
        sampled = rng.integers(len(passages), size=_PASSAGES_PER_STEP)
        lengths = rng.integers(
            1, offsets[sampled + 1] - offsets[sampled], endpoint=True
        )
        starts = rng.integers(
            offsets[sampled], offsets[sampled + 1] - lengths, endpoint=True
        )
        slice_offsets = lengths_to_offsets(lengths)
        spliced = passages.values.take(
            np.repeat(starts - slice_offsets[:-1], lengths) + range(slice_offsets[-1])
        )
        yield Words.of(spliced, slice_offsets[::_PASSAGES_PER_CHAIN]), np.repeat(
            labels[sampled], lengths
        )
