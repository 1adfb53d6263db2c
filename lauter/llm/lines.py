"""Deduplicate runs of lines across a corpus using sliding windows.

Only hashes and line numbers are shuffled to find duplicates. A window's first occurrence is a
minimum that is partially aggregated before the shuffle, so a footer on every page causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.corpus import broadcast_if_small, let
from lauter.operators.joins import null_safe_join
from lauter.sources.scratch import materialize, materialized

WINDOW_LINES = 3

_WINDOW_KEY_COLUMNS = ["hash", "check"]


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate line windows from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace.
    Its first occurrence is the one with the smallest ``doc_id`` (nulls first) and line number.
    Every line covered by a later occurrence is removed, including blank lines within it, so a long
    run of identical lines collapses to one.

    No rows are dropped: a text may become empty, and a null text stays null with zero lines. Texts
    shorter than a window are unchanged. Duplicate rows count as one document and get the same
    result. Other columns pass through, except that ``n_lines`` and ``n_removed`` are overwritten.
    """
    duplicates = find_repeated_spans(docs, window_lines)
    duplicates = broadcast_if_small(duplicates, 2 + 2 * F.size("spans"))
    join_condition = [
        docs["doc_id"].eqNullSafe(duplicates["doc_id"]),
        F.xxhash64(docs["text"]) == duplicates["version"],
    ]
    lines = F.split(docs["text"], "\n")
    spans = duplicates["spans"]
    deduplicated_text = F.array_join(
        let(lines, lambda bound: _lines_outside_spans(bound, spans)), "\n"
    )
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    result_columns = {
        "text": F.when(spans.isNull(), docs["text"]).otherwise(deduplicated_text),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
        "n_removed": F.coalesce(n_removed, F.lit(0)),
    }
    columns = {name: docs[f"`{name}`"] for name in docs.columns} | result_columns
    return docs.join(duplicates, join_condition, "left").select(
        *(column.alias(name) for name, column in columns.items())
    )


def find_repeated_spans(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return materialized (doc_id, version, spans) for documents that repeat an earlier window.

    ``version`` is the hash of the text. ``spans`` holds sorted, disjoint ranges of zero-based line
    numbers, with ``end`` exclusive.
    """
    window_hashes = _hash_line_windows(F.col("text"), window_lines)
    versioned_docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    position = F.struct("doc_id", "version", "start")
    with materialized(
        versioned_docs.select("doc_id", "version", F.inline(window_hashes))
    ) as windows:
        first_occurrences = windows.groupBy(_WINDOW_KEY_COLUMNS).agg(
            F.min(position).alias("first"), F.count("*").alias("n")
        )
        duplicates = null_safe_join(
            windows, first_occurrences.filter("n > 1"), _WINDOW_KEY_COLUMNS
        ).filter(position != F.col("first"))
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        spans_by_doc = duplicates.groupBy("doc_id", "version").agg(
            sorted_spans.alias("spans")
        )
        return materialize(
            spans_by_doc.withColumn("spans", let(F.col("spans"), _merge_spans))
        )


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return each window's line range and 128-bit hash; 64 bits would collide in a large corpus."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(" \t\r\f\v")).alias("content"),
            line_number.alias("number"),
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(line: Column, index: Column) -> Column:
            contents = [lines[index + offset].content for offset in range(window_lines)]
            return F.struct(
                F.xxhash64(*contents).alias("hash"),
                F.xxhash64(F.lit("check"), *contents).alias("check"),
                line.number.alias("start"),
                (lines[index + window_lines - 1].number + 1).alias("end"),
            )

        n_windows = F.greatest(F.array_size(lines) - window_lines + 1, F.lit(0))
        return F.transform(F.slice(lines, 1, n_windows), hash_window)

    lines = F.transform(F.split(text, "\n"), to_line_struct)
    return let(F.filter(lines, lambda line: line.content != ""), build_windows)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans. Both starts and ends must be in ascending order."""
    start_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    end_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span.end < F.get(spans, i + 1).start),
    )
    return F.zip_with(
        start_spans,
        end_spans,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.size(lines))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
