import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lauter.llm.bpe import EncodedChunk, merge_chunks, decode, encode
from lauter.llm.codec import Codec
from tests.llm.texts import documents, generate_text
from tests.support import create_dataframe

# Synthetic text fragments whose tokenization depends on the surrounding context.
FRAGMENTS = [*"aab \n\t'!s1é語🍺\u0301\u0323\xa0Σİ", "  ", "'ll", "the"]
FRAGMENTS += ["<|endoftext|>", "\u1100", "\u1161"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def generate_edge_case_texts():
    rng = random.Random(0)
    yield from (
        "a" * 1001,
        "ab" * 600,
        " " * 900 + "x",
        "e" + "\u0323" * 700 + "\u0302",
        "!" * 999,
    )
    yield generate_text(0, 300).replace(" ", "").replace(".", "")
    for _ in range(60):
        fragments = rng.sample(FRAGMENTS, rng.randint(2, len(FRAGMENTS)))
        yield "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 90]) for _ in range(60)
        )


@pytest.mark.parametrize("leaf_chars", [7, 150])
def test_merged_chunks_match_full_text_encoding(vocabulary, leaf_chars):
    codec = Codec.from_file(vocabulary)
    reference = Tokenizer.from_file(vocabulary)
    for text in generate_edge_case_texts():
        chunks = [
            text[start : start + leaf_chars]
            for start in range(0, len(text), leaf_chars)
        ]
        ids = codec.encode(pa.array(chunks)).to_numpy(zero_copy_only=False)
        merged = merge_chunks(codec, list(map(EncodedChunk, chunks, ids)))
        assert (
            merged.ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        )


def test_encoding_matches_reference_across_characters_and_positions(vocabulary):
    codec = Codec.from_file(vocabulary)
    reference = Tokenizer.from_file(vocabulary)
    texts = [f"{c} {c}a e{c}! {c}{c}{c}. x{c}y'{c}" for c in map(chr, range(0x700))]
    texts += [*generate_edge_case_texts(), ""]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert codec.encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]


def test_byte_level_encoding_round_trips(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = dict(enumerate(generate_edge_case_texts()))
    decoded_df = decode(encode(documents(spark, texts), vocabulary), vocabulary)
    assert dict(decoded_df.select("doc_id", "decoded").collect()) == texts


def test_encode_and_decode_match_reference_on_edge_cases_and_long_texts(
    spark, vocabulary
):
    long_text = generate_text(1, 30_000)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Hi!"), (4, "Hi!")]
    rows += [(5, long_text), (5, long_text), (None, long_text)]
    rows += [(5, text) for text in generate_edge_case_texts()]
    reference = Tokenizer.from_file(vocabulary)
    encoded = [
        (i, reference.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    ]
    actual = encode(
        documents(spark, rows), vocabulary, decoded=True, leaf_chars=500
    ).collect()
    assert Counter((i, tuple(ids), text) for i, ids, text in actual) == Counter(
        (i, tuple(ids), reference.decode(ids, skip_special_tokens=False))
        for i, ids in encoded
    )


def test_empty_input_and_unknown_token_ids(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).collect() == []
    tokens_df = create_dataframe(
        spark, "token_ids array<int>, decoded int", [(None, 1), ([], 2), ([10**6], 3)]
    )
    assert [row.decoded for row in decode(tokens_df, vocabulary).collect()] == [""] * 3
