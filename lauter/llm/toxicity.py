"""Score toxicity from the clauses matched by a weighted finite-state grammar.

A weighted lexicon maps tokens to symbols, and the grammar in ``transducers`` maps each clause to
matches: an insult or a threat, flagged if it is targeted, negated or reported speech. A match's
score is its lexical weight times its path weight. The sum per text is mapped to a probability.
Training adds word stems to the lexicon and fits all weights; without labels the defaults apply.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lauter.llm.abuse_words import SIGNS, WORDS
from lauter.llm.corpus import balanced_sample
from lauter.llm.transducers import (
    N_PATTERNS,
    Automaton,
    TokenKind,
    MatchFlag,
    clause_grammar,
)
from lauter.llm.words import (
    tokenize_lexical,
    make_list_array,
    ngram_hashes,
    map_text_column,
    make_struct_array,
)
from lauter.operators.ranking import first_per_group
from lauter.sources.scratch import materialized

# Maximum number of labelled rows used for training.
TRAINING_ROWS = 8000

# Minimum lift (toxic over clean document frequency) and log-likelihood gain to select a stem.
MIN_LIFT = 8
MIN_GAIN = 9.0

# A lexicon entry is a word prefix, or a whole word if it ends in a space.
_END_OF_WORD = " "
_STEM_LENGTHS = range(3, 9)

# Decay factor applied to a toxic text's weight each time a selected stem covers it.
_UNEXPLAINED_RATE = 0.4

# Features per pattern: its flags, and whether it is an untargeted threat, as in "kill the process".
_PATTERN_FEATURES = np.array(
    [
        [
            *(flag in flags for flag in MatchFlag),
            flags & (MatchFlag.THREAT | MatchFlag.AIMED) == MatchFlag.THREAT,
        ]
        for flags in map(MatchFlag, range(N_PATTERNS))
    ],
    float,
)

# Gaussian prior means and standard deviations that regularise training. In order: log weights of
# the five pattern features, coefficients for log clause total and log length, and the intercept.
_PRIOR_MEANS = np.array([0.3, 0.8, -2.5, -2.0, -2.5, 2.5, -0.3, 1.0])
_PRIOR_SCALES = np.array([1.0, 1.0, 1.0, 1.0, 1.0, 1.5, 0.5, 3.0])
_NO_MATCH_BASELINE = 0.05


def _default_lexicon() -> dict[str, tuple[int, float]]:
    entries = [
        *SIGNS.items(),
        *((kind, words.split()) for kind, words in WORDS.items()),
    ]
    return {
        word + _END_OF_WORD: (int(kind), 1.0)
        for kind, words in entries
        for word in words
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. ``lexicon`` maps entries to (token kind, weight); the longest match wins."""

    lexicon: Mapping[str, tuple[int, float]] = field(default_factory=_default_lexicon)
    parameters: np.ndarray = field(default_factory=_PRIOR_MEANS.copy)
    grammar: Automaton = field(default_factory=clause_grammar)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of each text's ``score`` (0 to 1) and matched clause count ``n_clauses``.

        A null or empty text matches nothing and scores near 0.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            pattern_totals, n_words, n_clauses = self.read(texts)
            log_odds, _ = _log_odds(self.parameters, pattern_totals, n_words)
            return make_struct_array(
                score=_sigmoid(log_odds).round(9), n_clauses=n_clauses
            )

        return map_text_column(score_batch, text, "score double, n_clauses bigint")

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's lexical weight per pattern, token count and matched clause count."""
        terminated = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.string()), "", "\n"
        )
        tokens = tokenize_lexical(terminated, signs="".join(SIGNS.values()))
        kinds, weights = (
            values[tokens.codes] for values in self._look_up(tokens.vocabulary)
        )
        is_end = kinds == TokenKind.END
        clause_ids = np.cumsum(is_end) - is_end
        text_indices = tokens.owners()[is_end]
        insult_weights, threat_weights = (
            np.bincount(clause_ids, weights * (kinds == kind))
            for kind in (TokenKind.INSULT, TokenKind.THREAT)
        )
        # The automaton resets after every clause, so clauses that cannot match are safe to skip.
        candidate_indices = np.flatnonzero(
            (insult_weights + threat_weights > 0)[clause_ids]
        )
        matches = np.array(
            self.grammar.matches(kinds[candidate_indices].tolist()), int
        ).reshape(-1, 2)
        matched_ids = clause_ids[candidate_indices[matches[:, 0]]]
        patterns = matches[:, 1]
        pattern_totals = np.zeros((len(texts), N_PATTERNS))
        match_weights = np.where(
            patterns & MatchFlag.THREAT.value,
            threat_weights[matched_ids],
            insult_weights[matched_ids],
        )
        np.add.at(pattern_totals, (text_indices[matched_ids], patterns), match_weights)
        return (
            pattern_totals,
            tokens.counts(),
            np.bincount(text_indices[np.unique(matched_ids)], minlength=len(texts)),
        )

    def _look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        entries = sorted(self.lexicon, key=len, reverse=True)
        terminated = pc.binary_join_element_wise(
            vocabulary.cast(pa.string()), "", _END_OF_WORD
        )
        matches = pc.extract_regex(
            terminated, f"^(?P<entry>{'|'.join(map(re.escape, entries))})"
        )
        indices = pc.index_in(
            pc.struct_field(matches, "entry"), pa.array(entries)
        ).fill_null(-1)
        kinds, weights = zip(*map(self.lexicon.get, entries), (TokenKind.OTHER, 0.0))
        return (
            np.array(kinds, np.int8)[indices.to_numpy()],
            np.array(weights)[indices.to_numpy()],
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents whose ``label`` in ``labels`` is 1 (toxic) or 0.

    Other labels and rows with nulls are dropped, and near-duplicates are removed. Returns the
    untrained model unless both classes are present.
    """
    model = ToxicityModel()
    sample = balanced_sample(docs, labels.filter("label IN (0, 1)"), max_rows)
    min_hash = map_text_column(_min_shingle_hash, "text", "bigint")
    deduplicated = first_per_group(
        sample.withColumn("sketch", min_hash), ["label", "sketch"], ["doc_id"]
    )
    with materialized(deduplicated) as sample:
        class_counts = dict(sample.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return model
        model = replace(
            model, lexicon=_learn_lexicon(sample, class_counts[1], class_counts[0])
        )

        def extract_features(texts: pa.Array) -> pa.Array:
            pattern_totals, n_words, _ = model.read(texts)
            totals_by_text = make_list_array(
                np.arange(len(texts) + 1) * N_PATTERNS, pattern_totals.ravel()
            )
            return make_struct_array(totals=totals_by_text, n_words=n_words)

        features = map_text_column(
            extract_features, "text", "totals array<double>, n_words bigint"
        ).alias("read")
        table = (
            sample.select("doc_id", "label", "n_labelled", features).toArrow().flatten()
        )
    table = table.sort_by("doc_id")
    is_toxic = table["label"].to_numpy()
    # The sample is balanced, so reweight it to restore the original class proportions.
    weights = table["n_labelled"].to_numpy() / np.where(
        is_toxic, class_counts[1], class_counts[0]
    )
    pattern_totals = (
        pc.list_flatten(table["read.totals"]).to_numpy().reshape(-1, N_PATTERNS)
    )
    fitted = _fit_parameters(
        pattern_totals,
        table["read.n_words"].to_numpy(),
        is_toxic,
        weights / weights.mean(),
    )
    return replace(model, parameters=fitted)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_odds(
    parameters: np.ndarray, pattern_totals: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's toxicity log odds and their Jacobian with respect to the parameters."""
    log_path_weights, coefficients = np.split(parameters, [_PATTERN_FEATURES.shape[1]])
    scores = pattern_totals * np.exp(_PATTERN_FEATURES @ log_path_weights)
    total_scores = scores.sum(axis=1) + _NO_MATCH_BASELINE
    features = np.column_stack(
        [np.log(total_scores), np.log1p(n_words / 100), np.ones(len(pattern_totals))]
    )
    path_gradients = (
        coefficients[0] * (scores @ _PATTERN_FEATURES) / total_scores[:, None]
    )
    return features @ coefficients, np.hstack([path_gradients, features])


def _fit_parameters(
    pattern_totals: np.ndarray,
    n_words: np.ndarray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the MAP estimate with damped Gauss-Newton steps, using the defaults as the prior."""
    parameters = _PRIOR_MEANS.copy()
    precision = _PRIOR_SCALES**-2.0
    for _ in range(100):
        log_odds, jacobian = _log_odds(parameters, pattern_totals, n_words)
        probs = _sigmoid(log_odds)
        gradient = jacobian.T @ (weights * (probs - is_toxic)) + precision * (
            parameters - _PRIOR_MEANS
        )
        hessian = (jacobian.T * weights * probs * (1 - probs)) @ jacobian + np.diag(
            precision
        )
        step = np.linalg.solve(hessian, gradient)
        parameters -= 0.5 * step / max(np.abs(step).max(), 1)
    return parameters


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return one MinHash value per text. Near-duplicates usually get the same value."""
    tokens = tokenize_lexical(texts)
    hashes_by_text = np.split(tokens.hashes(), tokens.offsets[1:-1])
    min_hashes = [
        ngram_hashes(hashes, min(len(hashes), 5)).min() for hashes in hashes_by_text
    ]
    return pa.array(np.array(min_hashes).view(np.int64))


def _extract_lexicon_entries(texts: pa.Array) -> pa.Array:
    """Return each text's candidate entries: its distinct words and stems shared by two or more.

    A stem that occurs in only one word is often a false positive.
    """
    tokens = tokenize_lexical(texts)
    vocabulary = tokens.vocabulary.to_numpy(zero_copy_only=False)

    def extract_entries(codes: np.ndarray) -> list[str]:
        distinct_words = vocabulary[list(set(codes.tolist()))]
        stem_counts = Counter(
            word[:n] for word in distinct_words for n in _STEM_LENGTHS if n <= len(word)
        )
        return [word + _END_OF_WORD for word in distinct_words] + [
            stem for stem, n in stem_counts.items() if n > 1
        ]

    entries_by_text = map(extract_entries, np.split(tokens.codes, tokens.offsets[1:-1]))
    return pa.array(list(entries_by_text), pa.list_(pa.string()))


def _learn_lexicon(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> dict[str, tuple[int, float]]:
    """Add predictive stems to the default lexicon, and weight insults and threats by precision."""
    lexicon = _default_lexicon()
    seeds = [
        entry
        for entry, (kind, _) in lexicon.items()
        if kind in (TokenKind.INSULT, TokenKind.THREAT)
    ]
    with_entries = sample.withColumn(
        "entries", map_text_column(_extract_lexicon_entries, "text", "array<string>")
    )
    entries = with_entries.select(
        "doc_id", "label", F.explode_outer("entries").alias("entry")
    )
    entry_stats = entries.groupBy("entry").agg(
        F.collect_list(F.when(F.col("label") == 1, F.col("doc_id"))).alias("holders"),
        F.count_if(F.col("label") == 0).alias("clean"),
    )
    toxic_count = F.size("holders").cast("bigint")
    clean_count = F.col("clean")
    is_predictive = (
        F.isnotnull("entry")
        & (toxic_count > 2)
        & (toxic_count * n_clean >= MIN_LIFT * clean_count * n_toxic)
    )
    # Among stems that match the same texts the longest is safest, so sort it first to win ties.
    candidates = entry_stats.filter(
        is_predictive | F.col("entry").isin(seeds)
    ).collect()
    candidates.sort(key=lambda row: (-len(row.entry), row.entry))

    selected = {*seeds, *_select_entries_greedily(candidates, n_toxic, n_clean)}
    for entry, toxic_doc_ids, n_clean_matches in candidates:
        kind, _ = lexicon.get(entry, (TokenKind.INSULT, 1.0))
        if entry in selected and kind in (TokenKind.INSULT, TokenKind.THREAT):
            lexicon[entry] = int(kind), (len(toxic_doc_ids) + 1) / (
                len(toxic_doc_ids) + n_clean_matches + 1
            )
    return lexicon


def _select_entries_greedily(
    candidates: list[Row], n_toxic: int, n_clean: int
) -> Iterator[str]:
    """Yield entries greedily by log-likelihood gain, down-weighting toxic texts already covered."""

    def log_likelihood(
        toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        return sum(
            n * np.log((n + 1e-9) / (toxic_counts + clean_counts + 2e-9))
            for n in (toxic_counts, clean_counts)
        )

    entries = np.array([row.entry for row in candidates], np.dtypes.StringDType)
    clean_counts = np.array([row.clean for row in candidates])
    entry_indices = np.array(
        [i for i, row in enumerate(candidates) for _ in row.holders], int
    )
    _, doc_indices = np.unique(
        [doc_id for row in candidates for doc_id in row.holders], return_inverse=True
    )
    doc_weights = np.ones(n_toxic)
    is_available = np.ones(len(entries), bool)
    while is_available.any():
        toxic_counts, toxic_total = (
            np.bincount(entry_indices, doc_weights[doc_indices], len(entries)),
            doc_weights.sum(),
        )
        split_score = log_likelihood(toxic_counts, clean_counts) + log_likelihood(
            np.maximum(toxic_total - toxic_counts, 0), n_clean - clean_counts
        )
        is_eligible = is_available & (
            toxic_counts * n_clean > clean_counts * toxic_total
        )
        gain = np.where(
            is_eligible, split_score - log_likelihood(toxic_total, n_clean), 0
        )
        if gain[best := gain.round(3).argmax()] < MIN_GAIN:
            return
        yield entries[best]
        doc_weights[doc_indices[entry_indices == best]] *= _UNEXPLAINED_RATE
        is_available &= ~np.strings.startswith(entries, entries[best])
        is_available &= ~np.strings.startswith(entries[best], entries)
