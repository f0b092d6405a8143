"""Vectorised SentencePiece normalisation that tracks the source offset of every output byte.

A model stores its rules as a compiled character map: a double-array trie (Aoe 1989) from byte strings to their
replacements. The longest matching rule is applied from left to right, and unmatched characters are copied.
"""

import re
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowwarden.llm.words import counts_to_offsets, concat_ranges

SPACE_MARK = "▁"

_SPACE = ord(" ")
# Bit masks for the fields of a 32-bit trie unit.
_HAS_LEAF = 1 << 8
_IS_FAR = 1 << 9
_LABEL = (1 << 31) | 0xFF
_VALUE = (1 << 31) - 1


class CharacterMap:
    """A compiled character map, stored as the trie size, the trie and the null-terminated `replacements`."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._offsets = self._units >> 10 << np.where(self._units & _IS_FAR, 8, 0)
        self.replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return each start's longest match length within its limit (0 if none) and the replacement's offset and size.

        The trie is traversed for all start positions at once, one byte per iteration.
        """
        lengths, offsets, sizes = result = np.zeros((3, len(starts)), np.int64)
        if not len(self._units):
            return result
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(active):
            labels = data[starts[active] + depth]
            depth = depth + 1
            children = nodes ^ labels
            has_child = self._units[children] & _LABEL == labels
            active = active[has_child]
            children = children[has_child]
            nodes = children ^ self._offsets[children]
            is_rule = self._units[children] & _HAS_LEAF > 0
            lengths[active[is_rule]], offsets[active[is_rule]] = (
                depth,
                self._units[nodes[is_rule]] & _VALUE,
            )
            in_bounds = starts[active] + depth < limits[active]
            active = active[in_bounds]
            nodes = nodes[in_bounds]
        matched = np.flatnonzero(lengths)
        sizes[matched] = (
            self._terminators[np.searchsorted(self._terminators, offsets[matched])]
            - offsets[matched]
        )
        return result


@dataclass(frozen=True)
class Aligned:
    """Concatenated normalised texts with their source offsets. Text `i` is `data[bounds[i]:bounds[i + 1]]`.

    Byte `b` comes from the character or rule match at offset `sources[b]` of its original text, and the end of text `i`
    maps to offset `ends[i]`.
    """

    data: np.ndarray
    sources: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray

    def texts(self) -> pa.Array:
        """Return the normalised texts as an Arrow array."""
        return pa.LargeStringArray.from_buffers(
            len(self.ends), pa.py_buffer(self.bounds), pa.py_buffer(self.data)
        )

    def where(self, mask: np.ndarray) -> "Aligned":
        """Keep only the bytes selected by `mask`."""
        return Aligned(
            self.data[mask],
            self.sources[mask],
            counts_to_offsets(mask)[self.bounds],
            self.ends,
        )

    def with_spaces(
        self, needs_space: np.ndarray, positions: np.ndarray, sources: np.ndarray
    ) -> "Aligned":
        """Insert a space into each text selected by `needs_space`, at the given position in `data`."""
        data = np.insert(self.data, positions[needs_space], _SPACE)
        sources = np.insert(self.sources, positions[needs_space], sources[needs_space])
        return Aligned(
            data, sources, self.bounds + counts_to_offsets(needs_space), self.ends
        )

    def escaped(self) -> "Aligned":
        """Replace every space with `SPACE_MARK`."""
        mark = SPACE_MARK.encode()
        is_space = self.data == _SPACE
        data = np.frombuffer(self.data.tobytes().replace(b" ", mark), np.uint8)
        shifts = (len(mark) - 1) * np.searchsorted(
            np.flatnonzero(is_space), self.bounds
        )
        return Aligned(
            data,
            np.repeat(self.sources, np.where(is_space, len(mark), 1)),
            self.bounds + shifts,
            self.ends,
        )

    def without_trailing(self, space_chars: str) -> "Aligned":
        """Strip trailing `space_chars` from each text and move its end offset to where they started."""
        stops = (
            self.bounds[:-1]
            + pc.binary_length(pc.utf8_rtrim(self.texts(), space_chars)).to_numpy()
        )
        ends = np.where(
            stops < self.bounds[1:], np.append(self.sources, 0)[stops], self.ends
        )
        return replace(self, ends=ends).where(
            np.arange(len(self.data)) < np.repeat(stops, np.diff(self.bounds))
        )


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's character map and whitespace rules, preserving user-defined `symbols`."""

    character_map: CharacterMap
    symbols: tuple[bytes, ...] = ()
    adds_space: bool = True
    space_is_suffix: bool = False
    squeezes_spaces: bool = False
    escapes_spaces: bool = True

    def __call__(self, texts: pa.Array) -> Aligned:
        """Normalise complete texts, which must be valid UTF-8. Null texts are treated as empty."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        raw = b"".join(encoded)
        raw_bounds = counts_to_offsets(np.fromiter(map(len, encoded), np.int64))
        buffer = np.append(
            np.frombuffer(raw, np.uint8), self.character_map.replacements
        )
        starts, positions, sizes = self._rewrites(raw, raw_bounds)
        rewrite_bounds = np.searchsorted(starts, raw_bounds)
        out_offsets = counts_to_offsets(sizes)
        offsets = (starts - np.repeat(raw_bounds[:-1], np.diff(rewrite_bounds))).astype(
            np.int32
        )
        aligned = Aligned(
            buffer[concat_ranges(positions, sizes)],
            np.repeat(offsets, sizes),
            out_offsets[rewrite_bounds],
            np.diff(raw_bounds),
        )

        first_rewrites = rewrite_bounds[:-1]
        if self.squeezes_spaces:
            aligned = aligned.where(
                ~_redundant_space_mask(aligned, np.repeat(out_offsets[:-1], sizes))
            )
            non_space = np.append(
                np.flatnonzero((sizes != 1) | (buffer[positions] != _SPACE)),
                len(starts),
            )
            first_rewrites = non_space[np.searchsorted(non_space, first_rewrites)]
        needs_space = self.adds_space & (first_rewrites < rewrite_bounds[1:])
        if not self.space_is_suffix:
            aligned = aligned.with_spaces(
                needs_space, aligned.bounds[:-1], np.append(offsets, 0)[first_rewrites]
            )
        if self.squeezes_spaces:
            aligned = aligned.without_trailing(" " + SPACE_MARK * self.escapes_spaces)
        if self.space_is_suffix:
            aligned = aligned.with_spaces(needs_space, aligned.bounds[1:], aligned.ends)
        return aligned.escaped() if self.escapes_spaces else aligned

    def _rewrites(
        self, raw: bytes, raw_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start of each rule match, symbol or copied character, and the offset and size of its output.

        Offsets index into `raw` concatenated with the character map's replacements.
        """
        data = np.frombuffer(raw, np.uint8)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.diff(starts, append=len(data))
        if not (len(self.character_map.replacements) or self.symbols):
            return starts, starts, widths
        limits = np.repeat(raw_bounds[1:], np.diff(np.searchsorted(starts, raw_bounds)))
        lengths, offsets, sizes = self.character_map.longest_matches(
            data, starts, limits
        )
        rewrites = np.where(
            lengths > 0, [lengths, len(data) + offsets, sizes], [widths, starts, widths]
        )
        for start, length in self._symbols_in(raw, raw_bounds):
            rewrites[:, np.searchsorted(starts, start)] = length, start, length
        is_applied = _non_overlapping_mask(starts, rewrites[0], widths)
        return starts[is_applied], rewrites[1, is_applied], rewrites[2, is_applied]

    def _symbols_in(self, raw: bytes, raw_bounds: np.ndarray) -> list[tuple[int, int]]:
        """Return every offset where a user-defined symbol starts, with the length of the longest match there."""
        if not self.symbols:
            return []
        pattern = re.compile(
            b"(?=(%b))"
            % b"|".join(map(re.escape, sorted(self.symbols, key=len, reverse=True)))
        )
        return [
            (match.start(), len(match[1]))
            for span in pairwise(raw_bounds)
            for match in pattern.finditer(raw, *span)
        ]


def _non_overlapping_mask(
    starts: np.ndarray, lengths: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Flag matches that do not start inside an earlier applied match. Only multi-character matches cause overlaps."""
    is_applied = np.ones(len(starts), bool)
    multi_char = np.flatnonzero(lengths > widths)
    for i, stop in zip(
        multi_char.tolist(),
        np.searchsorted(starts, starts[multi_char] + lengths[multi_char]).tolist(),
    ):
        if is_applied[i]:
            is_applied[i + 1 : stop] = False
    return is_applied


def _redundant_space_mask(aligned: Aligned, rewrite_starts: np.ndarray) -> np.ndarray:
    """Flag the leading spaces of each rewrite that follows a space or starts a text."""
    last_non_space = np.maximum.accumulate(
        np.where(aligned.data != _SPACE, np.arange(len(aligned.data)), -1)
    )
    return last_non_space < np.maximum(
        rewrite_starts - 1, np.repeat(aligned.bounds[:-1], np.diff(aligned.bounds))
    )
