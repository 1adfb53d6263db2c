"""Batch BPE encoding and decoding that matches the output of the ``tokenizers`` library.

A batch is split into words at boundaries shared by all common pre-tokenizers, and each distinct
word is encoded once. Plain words use vectorized BPE merges. Other words fall back to the library,
because their normalization and splitting depend on context.
"""

import json
import os
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lauter.llm.merges import Merges
from lauter.llm.words import Characters, Words, make_list_array, lengths_to_offsets

# A plain word is an optional space and up to this many letters. The letters must precede the Hebrew
# Unicode block (so Latin, Greek, Cyrillic or Armenian), a range in which no two letters combine.
_MAX_PLAIN_LENGTH = 32
_PLAIN_CHAR_LIMIT = chr(0x590)

_PUNCTUATION = '!"#$%&()*,./:;?'
_PROBE_TEXT = "It's ONE of the  12, or so.\n\nÉtéMax straße! (Ёж's) a#b \t c"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Codec:
    """A tokenizer serialized to tasks as a JSON string, so executors do not need its file."""

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def from_file(cls, path: str) -> "Codec":
        """Load a tokenizer file, raising ``ValueError`` if its word splitting is incompatible."""
        definition = Path(path).read_text(encoding="utf-8")
        probe_codec = cls(definition)
        probe_texts = pa.array([_PROBE_TEXT])
        if not probe_codec.encode(probe_texts).equals(
            probe_codec.encode_whole([_PROBE_TEXT])
        ):
            raise ValueError(
                f"The tokenizer in {path} does not encode each word by itself"
            )
        return cls(definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._words(texts)
        is_plain, symbols = self._plain_symbols(words.vocabulary)
        fallback_ids = self.encode_whole(words.vocabulary.filter(~is_plain).to_pylist())
        encoded = pa.concat_arrays([self._merges.apply(symbols), fallback_ids])
        encoded_indices = np.argsort(np.argsort(~is_plain, kind="stable"))
        return _concat_list_ranges(
            encoded.take(encoded_indices[words.codes]), words.offsets
        )

    def encode_whole(self, texts: list[str]) -> pa.ListArray:
        """Encode texts directly with ``tokenizers``. This is much slower than ``encode``."""
        encodings = (
            encoding.ids
            for batch in batched(texts, 1024)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return pa.array(list(encodings), _TOKEN_IDS_TYPE)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        ids = ids.fill_null([])
        flat_ids = ids.flatten()
        if self._tokenizer.decoder is None and (pc.max(flat_ids).as_py() or 0) < len(
            self._spellings
        ):
            # Without a decoder the library joins tokens with spaces, which is faster in Arrow.
            offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
            return pc.binary_join(
                make_list_array(offsets, self._spellings.take(flat_ids)), " "
            )
        texts = self._tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False)
        return pa.array(texts, pa.string())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merges(self) -> Merges:
        model = json.loads(self._definition)["model"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return Merges(model["vocab"], pairs)

    @cached_property
    def _spellings(self) -> pa.Array:
        vocab_size = self._tokenizer.get_vocab_size()
        return pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )

    def _words(self, texts: pa.Array) -> Words:
        """Start a new word at a space after a visible character or punctuation after a letter."""
        added_chars = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        characters = Characters(texts)
        is_punctuation = characters.map(
            (set(_PUNCTUATION) - set(added_chars)).__contains__, bool
        )
        is_start = (characters.points == ord(" ")) & np.roll(
            characters.within(r"^\p{Z}\p{C}"), 1
        )
        is_start |= is_punctuation & np.roll(characters.map(_is_plain_letter, bool), 1)
        is_start[characters.offsets[:-1]] = True
        keep_mask = np.ones(len(is_start), bool)
        keep_mask[characters.offsets[1:] - 1] = False
        return characters.cut(keep_mask, is_start & keep_mask)

    def _plain_symbols(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the plain words and their symbol ids before any BPE merges."""
        characters, symbol_table = Characters(words), []

        def register_character(character: str) -> int:
            symbol_table.extend(
                self._symbols(character, is_last) for is_last in (False, True)
            )
            return len(symbol_table) - 2

        codes = characters.map(register_character, np.intp)
        starts = characters.offsets[:-1]
        ends = characters.offsets[1:] - 1
        codes[ends - 1] += 1
        is_unsupported = np.array([ids is None for ids in symbol_table])[codes]
        is_unsupported[
            np.setdiff1d(np.flatnonzero(characters.points == ord(" ")), starts, True)
        ] = True
        is_unsupported[ends] = False
        is_plain = np.diff(lengths_to_offsets(is_unsupported)[characters.offsets]) == 0
        is_plain &= ends - starts <= _MAX_PLAIN_LENGTH
        symbol_ids = pa.array(
            [ids or [] for ids in symbol_table], _TOKEN_IDS_TYPE
        ).take(codes)
        return is_plain, _concat_list_ranges(symbol_ids, characters.offsets).filter(
            is_plain
        )

    def _symbols(self, character: str, is_last: bool) -> list[int] | None:
        """Return a character's symbol ids within a plain word, or None if it is not valid there."""
        if not (_is_plain_letter(character) or character == " " and not is_last):
            return None
        tokenizer, text = self._tokenizer, character + "a"
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        if not all(map(_is_plain_letter, text.removeprefix(" "))):
            return None
        (pre_token, _), *extra_pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            text
        )
        symbols = list(pre_token.removesuffix("a"))
        if is_last:
            symbols[-1] += tokenizer.model.end_of_word_suffix or ""
        ids = list(map(tokenizer.token_to_id, symbols))
        return None if extra_pre_tokens or None in ids else ids


def _is_plain_letter(character: str) -> bool:
    return character.lower().isalpha() and character < _PLAIN_CHAR_LIMIT


def _concat_list_ranges(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return make_list_array(
        lengths_to_offsets(lists.value_lengths().to_numpy())[offsets], lists.flatten()
    )
