"""Naive reference implementations of the corpus operators, used as test oracles."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return {tuple(words[start : start + length]) for start in starts}


def links(texts, length, percent):
    """Return the Jaccard similarity of each document pair at or above ``percent``."""
    shingle_sets = {
        doc_id: shingles(text, length) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in overlaps.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in overlaps.items()
        if 100 * n >= percent * union_sizes[pair]
    }


def near_duplicate_groups(texts, length, percent):
    """Return a (doc_id, n_shingles, component_id) row for each document."""
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in links(texts, length, percent):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles(text, length)), min(components[i]))
        for i, text in texts.items()
    ]


def deduplicate_lines(texts):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        trimmed = [line.strip(" \t\r\f\v") for line in lines]
        non_blank = [index for index, line in enumerate(trimmed) if line]
        for indices in zip(non_blank, non_blank[1:], non_blank[2:]):
            window = tuple(trimmed[index] for index in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        remaining_lines = (
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id] = text and "\n".join(remaining_lines)
    return results


def _passes_luhn(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


def _digits(value):
    return [int(character) for character in value if character.isdigit()]


_HIGH_CONFIDENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(_digits(value)) <= 19 and _passes_luhn(_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def find_high_confidence_pii_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(
            _HIGH_CONFIDENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def brute_force_neighbours(vectors, query_ids, k):
    """Return the top ``k`` (vec_id, score) pairs per query, ranked by inner product."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    results = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        order = np.lexsort([ids, -scores])
        top_k = order[ids[order] != query_id][:k]
        results[query_id] = list(zip(ids[top_k].tolist(), scores[top_k].tolist()))
    return results


def alignment_score(a, b, match=2, mismatch=-1, gap=-1):
    best_score, row = 0, [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            diagonal_score = prev_row[j] + (match if x == y else mismatch)
            row.append(max(0, diagonal_score, prev_row[j + 1] + gap, row[j] + gap))
        best_score = max(best_score, *row)
    return best_score
