"""Vectorised tokenization of texts into flat arrays of 64-bit hashes, used by Spark tasks on Arrow batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

# Byte classes. A token is a run of bytes of the same class, other than the separator class `_GAP`.
_GAP, _LETTER, _MARK = 0, 1, 2
_WHITE_SPACE = b" \t\n\v\f\r"
_IS_LETTER = [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
_WHITESPACE_BYTE_CLASSES = bytes(
    _GAP if byte in _WHITE_SPACE else _LETTER for byte in range(256)
)
_PLAIN_BYTE_CLASSES = bytes(
    _LETTER if _IS_LETTER[byte] else _GAP for byte in range(256)
)
_PUNCTUATION_BYTE_CLASSES = bytes(
    _LETTER if _IS_LETTER[byte] else _GAP if byte in _WHITE_SPACE else _MARK
    for byte in range(256)
)

# UTF-8 lead byte and length of U+0080-U+00BF and U+2000-U+2FFF: special spaces, quotes, dashes and symbols.
_MULTIBYTE_PUNCTUATION = ((0xC2, 2), (0xE2, 3))
_FULL_WIDTH_PUNCTUATION = "[\u3000-\u3003\u3008-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """Token hashes for a batch of texts, in order. The hashes of text `i` are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Build an instance from the output of `as_lists`."""
        return cls(
            lists.flatten().to_numpy().view(np.uint64),
            counts_to_offsets(lists.value_lengths().to_numpy()),
        )

    def as_lists(self) -> pa.ListArray:
        """Return one list of hashes per text, as signed integers for compatibility with Spark."""
        return pa.ListArray.from_arrays(self.bounds, self.hashes.view(np.int64))

    @property
    def counts(self) -> np.ndarray:
        """The number of hashes in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def of(self, text_index: int) -> np.ndarray:
        """Return the hashes of the text at `text_index`."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def ngrams(self, n: int, whole_if_short: bool = False) -> "Words":
        """Hash each text's n-grams. A text under `n` tokens yields none, or one of all its tokens if `whole_if_short`."""
        counts, starts = self.counts, self.bounds[:-1]
        is_short = whole_if_short & (counts > 0) & (counts < n)
        ngram_hashes = self.hashes.copy()
        for step in range(1, min(n, len(ngram_hashes))):
            completed_starts = starts[is_short & (counts <= step)]
            completed_hashes = ngram_hashes[completed_starts]
            ngram_hashes[:-step] *= _HASH_MULTIPLIER
            ngram_hashes[:-step] += self.hashes[step:]
            ngram_hashes[completed_starts] = completed_hashes
        ngram_counts = np.maximum(counts - n + 1, is_short)
        return Words(
            mix64(ngram_hashes[concat_ranges(starts, ngram_counts)]),
            counts_to_offsets(ngram_counts),
        )


@dataclass(frozen=True)
class WordSpans:
    """Token spans in the byte buffer `data`. The tokens of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashed(self, first_bytes: int | None = None) -> Words:
        """Hash each token, or only its prefix of `first_bytes` bytes. Tokens are read in 8-byte blocks."""
        lengths = (
            self.lengths
            if first_bytes is None
            else np.minimum(self.lengths, first_bytes)
        )
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sums = (
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * _HASH_MULTIPLIER
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            tail_counts = (lengths[long_idx] - 1) // 8
            token_idx = np.repeat(long_idx, tail_counts)
            offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
            tail = (
                blocks[self.starts[token_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - offset, 8)]
            )
            sums[long_idx] += np.add.reduceat(
                mix64(tail + offset.view(np.uint64) * _HASH_MULTIPLIER),
                counts_to_offsets(tail_counts)[:-1],
            )
        return Words(mix64(sums), self.bounds)


def tokenize_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase A-Z and split on ASCII whitespace. A null text yields no tokens."""
    return _tokenize(pc.ascii_lower(texts), _WHITESPACE_BYTE_CLASSES)


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric tokens, dropping punctuation."""
    return _tokenize(pc.utf8_lower(texts), _PLAIN_BYTE_CLASSES)


def tokenize_multilingual(texts: pa.Array) -> WordSpans:
    """Tokenize like `tokenize_alphanumeric`, but emit one token per character for scripts written without spaces."""
    spans = tokenize_alphanumeric(texts)
    data = np.frombuffer(spans.data, np.uint8)
    # Fast path: these scripts use 3- or 4-byte characters, and in most texts only quotes and dashes are that long.
    if (data[data >= 0xE0] == 0xE2).all():
        return spans
    cleaned = pc.replace_substring_regex(texts, _FULL_WIDTH_PUNCTUATION, " ")
    return tokenize_alphanumeric(
        pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPTS, r" \0 ")
    )


def tokenize_with_punctuation(texts: pa.Array) -> WordSpans:
    """Split texts into alphanumeric runs and punctuation runs, preserving case."""
    return _tokenize(texts, _PUNCTUATION_BYTE_CLASSES)


def _tokenize(texts: pa.Array, class_table: bytes) -> WordSpans:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    byte_classes = np.frombuffer(bytearray(data).translate(class_table), np.uint8)
    if (punctuation_class := class_table[ord(".")]) != _LETTER:
        for lead_byte, num_bytes in _MULTIBYTE_PUNCTUATION:
            lead_positions = np.flatnonzero(np.frombuffer(data, np.uint8) == lead_byte)
            byte_classes[lead_positions[:, None] + np.arange(num_bytes)] = (
                punctuation_class
            )
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_idx = np.flatnonzero(byte_classes[boundaries] != _GAP)
    starts = boundaries[start_idx]
    text_offsets = counts_to_offsets(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )
    return WordSpans(
        data,
        starts,
        boundaries[start_idx + 1] - starts,
        np.searchsorted(starts, text_offsets),
    )


def get_chunk_slices(texts: pa.Array, target_bytes: int = PIECE_BYTES) -> list[slice]:
    """Return slices that group whole texts into chunks of about `target_bytes`, to keep intermediate arrays small."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if stop > start]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the `text` column of each holds about `target_bytes`."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in get_chunk_slices(batch["text"], target_bytes)
    )
