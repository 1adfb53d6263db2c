"""Cut batches of texts into words inside a task, with array operations instead of a loop."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are handled about this many bytes at a time, which bounds a task's working arrays.
SLICE_BYTES = 2**19

# Scripts that put no spaces between words. Each of their characters counts as a word.
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"

# The odd number nearest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def map_text_column(
    work: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """The column that ``work`` computes from slices of ``text``, one value for each."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _with_memory_cleanup(batches):
            yield from (
                work(texts[rows]) for rows in slice_by_size(pc.binary_length(texts))
            )

    return F.arrow_udf(run, result_type)(text)


def map_texts(
    docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """The rows that ``work`` makes of slices of ``docs``, any number for each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_memory_cleanup(batches):
            yield from (
                work(batch[rows])
                for rows in slice_by_size(pc.binary_length(batch["text"]))
            )

    return docs.mapInArrow(run, schema)


def _with_memory_cleanup(batches: Iterable) -> Iterator:
    """Give freed memory back before and after a task, as the worker lives on for other tasks."""
    _release_memory()
    yield from batches
    _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # The GNU C library keeps what NumPy and the tokenizer have freed until it is asked.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_by_size(sizes: pa.Array) -> list[slice]:
    """Ranges of whole rows whose ``sizes`` add up to about ``SLICE_BYTES``."""
    filled = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // SLICE_BYTES
    starts = np.flatnonzero(run_starts(filled)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(29))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive hashes."""
    n_grams = max(len(hashes) - length + 1, 0)
    grams = np.full(n_grams, _GOLDEN_RATIO_64)
    for place in range(length):
        grams = mix64(grams + hashes[place : place + n_grams])
    return grams


@dataclass(frozen=True)
class Words:
    """The words of some texts in reading order, as ``codes`` into the distinct ``vocabulary``.

    Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def vocabulary_hashes(self) -> np.ndarray:
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


class Characters:
    """The code ``points`` of some texts, each followed by a line break. Null counts as empty."""

    def __init__(self, texts: pa.Array):
        stored = texts.fill_null("").cast(pa.large_binary())
        line_break = pa.scalar(b"\n", stored.type)
        nothing = pa.scalar(b"", stored.type)
        ended = pc.binary_join_element_wise(stored, nothing, line_break)
        try:
            lengths = pc.utf8_length(ended.cast(pa.large_string())).to_numpy()
            joined = str(memoryview(get_byte_view(ended)), "utf-8")
        except pa.ArrowInvalid:
            mended = [text.decode(errors="replace") for text in ended.to_pylist()]
            lengths, joined = list(map(len, mended)), "".join(mended)
        self.offsets = lengths_to_offsets(lengths)
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._present = np.flatnonzero(np.bincount(self.points, minlength=1))

    def map(self, function: Callable[[str], object], dtype: type) -> np.ndarray:
        """``function`` of every character. It is called once for each distinct one."""
        table = np.zeros(self._present.max(initial=0) + 1, dtype)
        table[self._present] = [function(chr(point)) for point in self._present]
        return table.take(self.points)

    def within(self, members: str) -> np.ndarray:
        """Whether each character belongs to the regular expression class ``[members]``."""
        pattern = regex.compile(f"[{members}]")
        return self.map(lambda character: bool(pattern.match(character)), bool)

    def cut(
        self, kept: np.ndarray, begins: np.ndarray, lowercase: bool = False
    ) -> Words:
        """The words made of the ``kept`` characters, a new one wherever ``begins`` says."""
        spelled = self.map(lambda c: ord(c.lower()[0] if lowercase else c), np.uint32)
        data = spelled[kept].tobytes().decode("utf-32-le").encode()
        leading_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        bounds = np.append(leading_bytes[np.flatnonzero(begins[kept])], len(data))
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        return Words.of(words, np.searchsorted(np.flatnonzero(begins), self.offsets))


def get_byte_view(values: pa.Array) -> np.ndarray:
    """All bytes of a newly computed string or binary array, without copying."""
    n_bytes = pc.sum(pc.binary_length(values)).as_py() or 0
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, n_bytes)


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """What stands between ASCII white space, with A to Z in lowercase."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    filled = pc.binary_length(pieces.values).to_numpy() > 0
    return Words.of(
        pieces.values.filter(filled),
        lengths_to_offsets(filled)[pieces.offsets.to_numpy()],
    )


def tokenize_lexical(
    texts: pa.Array, letters: str = r"\p{L}\p{M}\p{N}", signs: str = ""
) -> Words:
    """Runs of ``letters`` in lowercase, and each of the ``signs`` as a word of its own."""
    characters = Characters(texts)
    kept = characters.within(letters + signs)
    alone = characters.within(UNSPACED_SCRIPTS + signs)
    continued = np.roll(kept & ~alone, 1) & ~alone
    return characters.cut(kept, kept & ~continued, lowercase=True)
