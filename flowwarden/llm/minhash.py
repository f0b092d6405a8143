"""Per-task routines for near-duplicate detection: shingling, MinHash signatures and similarity checks."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from flowwarden.llm.words import (
    Words,
    counts_to_offsets,
    concat_ranges,
    mix64,
    tokenize_on_whitespace,
)

# False negative probability of the signature check for a pair exactly at the similarity threshold.
_SIGNATURE_MISS_PROBABILITY = 1e-8
# Number of shingles hashed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 17
# Within a tile, a shingle is common if it occurs in more than 1 in N sets, where N is this value.
_COMMON_SHINGLE_THRESHOLD = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Texts match if their `shingle_words`-word shingle sets have a Jaccard similarity >= `percent`.

    A pair is a candidate if it agrees in any of `bands` bands of `rows` MinHash values. With the defaults, the false
    negative rate is 1 in 4 million at exactly 75% similarity, and 1 in a billion at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingle_words, bands and rows must be positive, and percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Words:
        """Return the sorted, distinct shingles of each text. A text with too few words becomes a single shingle."""
        shingles = (
            tokenize_on_whitespace(texts)
            .hashed()
            .ngrams(self.shingle_words, whole_if_short=True)
        )
        for text_index in range(len(texts)):
            shingles.of(text_index).sort()
        is_first_occurrence = np.ones(len(shingles.hashes), bool)
        is_first_occurrence[1:] = shingles.hashes[1:] != shingles.hashes[:-1]
        is_first_occurrence[shingles.bounds[:-1][shingles.counts > 0]] = True
        return Words(
            shingles.hashes[is_first_occurrence],
            counts_to_offsets(is_first_occurrence)[shingles.bounds],
        )

    def signatures(self, sets: Words) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add hashing: a * x + b modulo 2^32, with a odd."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (2, self.bands * self.rows), np.uint32
        )
        minima = np.full(
            (len(multipliers), len(sets.counts)), np.iinfo(np.uint32).max, np.uint32
        )
        set_ids = sets.owners
        for start in range(0, len(sets.hashes), _CHUNK_SIZE):
            keys = (sets.hashes[start : start + _CHUNK_SIZE] >> np.uint64(16)).astype(
                np.uint32
            )
            set_starts = np.flatnonzero(
                np.diff(set_ids[start : start + _CHUNK_SIZE], prepend=-1)
            )
            hashed = np.empty_like(keys)
            chunk_minima = np.empty((len(multipliers), len(set_starts)), np.uint32)
            for hash_index, (multiplier, increment) in enumerate(
                zip(multipliers | 1, increments)
            ):
                np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
                np.minimum.reduceat(hashed, set_starts, out=chunk_minima[hash_index])
            chunk_set_ids = set_ids[start + set_starts]
            minima[:, chunk_set_ids] = np.minimum(
                minima[:, chunk_set_ids], chunk_minima
            )
        return np.ascontiguousarray(minima.T)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of each signature."""
        indexed_hashes = signatures.astype(np.uint64) | np.arange(
            signatures.shape[1], dtype=np.uint64
        ) << np.uint64(32)
        return (
            mix64(indexed_hashes)
            .reshape(-1, self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature values required to compare two sets exactly."""
        num_hashes = self.bands * self.rows
        threshold = self.percent / 100
        pmf = (
            math.comb(num_hashes, k)
            * threshold**k
            * (1 - threshold) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        )
        return sum(cdf < _SIGNATURE_MISS_PROBABILITY for cdf in accumulate(pmf))


class _IntersectionCounter:
    """Computes exact intersection sizes between one set and many others.

    Common shingles are compared using bitsets. Rare shingles are looked up in an inverted index with short posting lists.
    """

    def __init__(self, sets: pa.ListArray) -> None:
        self.sizes = sets.value_lengths().to_numpy().astype(np.int64)
        shingles = sets.flatten().to_numpy()
        order = np.argsort(shingles)
        self._holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        posting_starts = np.flatnonzero(
            np.append(True, shingles[order][1:] != shingles[order][:-1])
        )
        counts = np.diff(posting_starts, append=len(shingles))

        is_common = counts > 1 + len(sets) // _COMMON_SHINGLE_THRESHOLD
        membership = np.zeros((len(sets), -(-is_common.sum() // 64) * 64), bool)
        columns = np.repeat(np.arange(is_common.sum()), counts[is_common])
        membership[self._holders[np.repeat(is_common, counts)], columns] = True
        self._bits = np.packbits(membership, axis=1).view(np.uint64)
        self._bounds = counts_to_offsets(self.sizes)
        self._lists = np.empty((2, len(shingles)), np.int64)
        self._lists[:, order] = np.repeat(
            [posting_starts, counts * ~is_common], counts, axis=1
        )

    def of(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        postings = self._holders[
            concat_ranges(
                *self._lists[:, self._bounds[probe] : self._bounds[probe + 1]]
            )
        ]
        bitset_counts = np.bitwise_count(
            self._bits[candidates] & self._bits[probe]
        ).sum(axis=1, dtype=np.int64)
        return (
            bitset_counts + np.bincount(postings, minlength=len(self.sizes))[candidates]
        )


def find_spanning_edges(tile: pa.Table, method: MinHash, min_matches: int) -> pa.Table:
    """Compare the tile's probes with its targets, and return the spanning edges (a, b) that connect similar rows.

    Rows with the same `label` are already in the same connected component and are skipped. Other pairs are filtered by
    signature first, then verified by exact Jaccard similarity.
    """
    column_names = ("node", "label", "is_probe", "is_target")
    nodes, labels, is_probe, is_target = (
        tile[name].to_numpy().copy() for name in column_names
    )
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    counter, edges = None, []
    for probe in np.flatnonzero(is_probe):
        is_target[probe] = False
        candidates = np.flatnonzero(is_target & (labels != labels[probe]))
        candidates = candidates[
            (sketches[candidates] == sketches[probe]).sum(axis=1, dtype=np.uint16)
            >= min_matches
        ]
        if len(candidates):
            counter = counter or _IntersectionCounter(tile["shingles"].combine_chunks())
            overlaps = counter.of(probe, candidates)
            similar = candidates[
                100 * overlaps
                >= method.percent
                * (counter.sizes[candidates] + counter.sizes[probe] - overlaps)
            ]
            merged_labels, first_indices = np.unique(labels[similar], return_index=True)
            edges += [(nodes[probe], node) for node in nodes[similar[first_indices]]]
            labels[np.isin(labels, merged_labels)] = labels[probe]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T.copy())))
