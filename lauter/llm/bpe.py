"""Byte-pair encoding and decoding using a ``tokenizers`` vocabulary file.

Long texts are encoded by tree concatenation. Each is split into leaf chunks regardless of word
boundaries, and the chunks are encoded in separate tasks and merged pairwise from the bottom up.
Each merge re-encodes a window around the boundary, doubling it until it matches the tokens on both
sides. The resulting ids are identical to the library's encoding of the whole text.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauter.llm.codec import Codec
from lauter.llm.corpus import explode_salts
from lauter.llm.words import (
    make_list_array,
    lengths_to_offsets,
    map_text_column,
    slice_by_size,
    make_struct_array,
)

LEAF_CHARS = 32_768

# A merge starts with INITIAL_WINDOW_SIZE characters per side (longer than any special token) and
# finishes once MIN_MATCHING_TOKENS tokens are unchanged on each side of the changed tokens.
INITIAL_WINDOW_SIZE = 64
MIN_MATCHING_TOKENS = 4


class EncodedChunk(NamedTuple):
    text: str
    ids: np.ndarray


def merge_chunks(codec: Codec, chunks: Sequence[EncodedChunk]) -> EncodedChunk:
    """Merge consecutive, separately encoded chunks into the encoding of their combined text."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_chunks(codec, chunks[:middle])
    right = merge_chunks(codec, chunks[middle:])
    window_size = INITIAL_WINDOW_SIZE
    while (ids := _merge_at_boundary(codec, left, right, window_size)) is None:
        window_size *= 2
    return EncodedChunk(left.text + right.text, ids)


def _merge_at_boundary(
    codec: Codec, left: EncodedChunk, right: EncodedChunk, window_size: int
) -> np.ndarray | None:
    """Return the token ids of both chunks combined, or None if ``window_size`` is too small."""
    tail = left.text[-window_size:]
    head = right.text[:window_size]
    encoded = codec.encode_whole([tail, head, tail + head])
    tail_ids, head_ids, combined_ids = encoded.to_numpy(zero_copy_only=False)
    prefix_len = _common_prefix_length(tail_ids, combined_ids)
    suffix_len = _common_prefix_length(head_ids[::-1], combined_ids[prefix_len:][::-1])
    n_changed_left = len(tail_ids) - prefix_len
    n_changed_right = len(head_ids) - suffix_len
    if tail != left.text and not _window_tokens_match(
        tail, tail_ids[::-1], left.ids[::-1], n_changed_left
    ):
        return None
    if head != right.text and not _window_tokens_match(
        head, head_ids, right.ids, n_changed_right
    ):
        return None
    boundary_ids = combined_ids[prefix_len : len(combined_ids) - suffix_len]
    return np.concatenate(
        [
            left.ids[: len(left.ids) - n_changed_left],
            boundary_ids,
            right.ids[n_changed_right:],
        ]
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_len = min(len(a), len(b))
    return int(np.flatnonzero(a[:min_len] != b[:min_len]).min(initial=min_len))


def _window_tokens_match(
    window: str, window_ids: np.ndarray, chunk_ids: np.ndarray, n_changed: int
) -> bool:
    """Check that window and chunk tokens match from the boundary to well past the changed tokens.

    Combining marks compose and reorder over any distance, so a window of only marks is rejected.
    """
    has_base = any(
        not unicodedata.category(character).startswith("M") for character in window
    )
    return (
        has_base
        and _common_prefix_length(window_ids, chunk_ids)
        >= n_changed + MIN_MATCHING_TOKENS
    )


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    decoded: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Return (doc_id, token_ids) for each row of ``docs``, without adding special tokens.

    Set ``decoded`` to also append the column from ``decode`` without a second Python worker per task.

    No truncation or padding is applied, and null or empty texts yield no ids. Null document ids and
    duplicate rows are encoded as usual, and extra columns are ignored. Only texts longer than
    ``leaf_chars`` bytes are shuffled.
    """
    codec = Codec.from_file(tokenizer_file)
    result_type = (
        "token_ids array<int>, decoded string" if decoded else "token_ids array<int>"
    )

    def build_result(ids: pa.ListArray) -> pa.StructArray:
        return make_struct_array(
            token_ids=ids, **({"decoded": codec.decode(ids)} if decoded else {})
        )

    def merge_document_chunks(table: pa.Table) -> pa.Table:
        table = table.sort_by("leaf")
        chunks = map(EncodedChunk, table["text"].to_pylist(), table["ids"].to_numpy())
        ids = merge_chunks(codec, list(chunks)).ids
        document = table.select(["doc_id", "count"]).slice(0, 1)
        return document.append_column(
            "result", build_result(make_list_array(lengths_to_offsets([len(ids)]), ids))
        )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.octet_length("text") > leaf_chars
    result_col = map_text_column(
        lambda batch: build_result(codec.encode(batch)), "text", result_type
    )
    short_docs = texts.filter(~is_long).select("doc_id", result_col.alias("result"))

    chunk_texts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    encoded_chunks = (
        texts.filter(is_long)
        .withColumn("version", F.xxhash64("text"))
        .select("doc_id", "version", F.posexplode(chunk_texts).alias("leaf", "text"))
        .groupBy("doc_id", "version", "leaf", "text")
        .count()
        .withColumn("ids", map_text_column(codec.encode, "text", "array<int>"))
    )
    schema = f"{short_docs.schema.toDDL()}, count bigint"
    merged = encoded_chunks.groupBy("doc_id", "version").applyInArrow(
        merge_document_chunks, schema
    )
    long_docs = merged.withColumn("copy", explode_salts("count")).select(
        short_docs.columns
    )
    return short_docs.union(long_docs).select("doc_id", "result.*")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` text column.

    Null or empty ids decode to an empty string. An existing ``decoded`` column is overwritten.
    """
    codec = Codec.from_file(tokenizer_file)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                codec.decode(ids[rows]) for rows in slice_by_size(ids.value_lengths())
            )

    return encoded.withColumn("decoded", decode_batches("token_ids"))
