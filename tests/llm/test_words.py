import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lauter.llm import corpus
from lauter.llm.bloom import BloomFilter
from lauter.llm.words import (
    SLICE_BYTES,
    tokenize_lexical,
    slice_by_size,
    tokenize_on_whitespace,
)
from tests.llm.texts import documents
from tests.support import collect_multiset, create_dataframe

TEXTS = st.lists(st.none() | st.text("aBÉß1 \t\n\x0b\x1c\xa0.\u0301語🍺"), min_size=1)


def decode_words(tokenized):
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenizers_match_reference_regexes(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    texts = [text or "" for text in texts]
    whitespace_tokens = [
        regex.findall(r"[^ \t-\r]+", text.replace("B", "b")) for text in texts
    ]
    lexical_tokens = [
        regex.findall("語|[abéß1\u0301]+", text.lower()) for text in texts
    ]
    assert (
        decode_words(tokenize_on_whitespace(array)),
        decode_words(tokenize_lexical(array)),
    ) == (whitespace_tokens, lexical_tokens)


def test_invalid_utf8_bytes_act_as_delimiters():
    # Deliberately corrupted UTF-8.
    texts = pa.array([b"a\xffb", b"c"]).view(pa.string())
    assert decode_words(tokenize_lexical(texts)) == [["a", "b"], ["c"]]


def test_slices_cover_every_row_once():
    sizes = pa.array([1, None, 3 * SLICE_BYTES, 0, SLICE_BYTES, 5])
    assert slice_by_size(sizes) == [slice(0, 3), slice(3, 5), slice(5, 6)]
    assert slice_by_size(sizes[:0]) == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(5000).select(F.xxhash64("id"))
    hashes = keys_df.toArrow()[0].to_numpy()
    absent_hashes = np.random.default_rng(0).integers(2**63, size=10**5)
    default_filter = BloomFilter.of(keys_df)
    capped_filter = BloomFilter.of(keys_df, max_bytes=1024)
    assert (
        len(default_filter.possible_hits(hashes))
        == len(capped_filter.possible_hits(hashes))
        == 5000
    )
    assert len(default_filter.possible_hits(absent_hashes)) < 5
    assert capped_filter.blocks.nbytes <= 1024


def test_balanced_sample_is_bounded_and_includes_minority_class(spark):
    docs_df = documents(spark, [(i, "text") for i in [*range(1000), 0]])
    labels_df = create_dataframe(
        spark, "doc_id bigint, label boolean", [(i, i < 10) for i in range(1000)]
    )
    actual = collect_multiset(
        corpus.balanced_sample(docs_df, labels_df, 60), "label", "n_labelled"
    )
    assert actual == {(True, 10): 10, (False, 990): 50}


def test_broadcasts_only_small_tables(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_VALUES", 10)
    small_df = spark.range(10)
    large_df = spark.range(11)
    assert corpus.broadcast_if_small(small_df) is not small_df
    assert corpus.broadcast_if_small(large_df) is large_df
