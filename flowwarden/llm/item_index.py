"""In-memory index over one block of benchmark items, which a task matches its document passages against."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa

from flowwarden.llm.latent import LatentSpace, Passages, WordFrequencies
from flowwarden.llm.words import (
    Words,
    counts_to_offsets,
    tokenize_multilingual,
    concat_ranges,
)

# When a verbatim copy of an item counts as a leak: never, only together with the answer, or on its own.
ITEM_CATEGORIES = ("too_common", "needs_answer", "telling")
_TOO_COMMON, _NEEDS_ANSWER, _TELLING = range(3)

# Batch sizes for cosine similarities, n-gram occurrences and candidate pairs.
_COSINE_BATCH_SIZE = 1 << 17
_OCCURRENCE_BATCH_SIZE = 1 << 18
_CANDIDATE_BATCH_SIZE = 2048
# Hash prefix length for the prefilter. Each passage stores a bitmask of its word positions per prefix.
_PREFILTER_BITS = 8

# Parallel arrays of document passage indices and item passage indices.
_Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document passage leaks a benchmark item passage.

    The document passage is extended by half a passage on each side. The longest common subsequence (LCS) of the two
    must have at least `least_words` words and cover `verbatim_share` of the item passage, or `paraphrase_share` if the
    answer is present. A pair is compared if its cosine similarity is at least `cosine_slack` times that of the weakest
    qualifying match.

    An exact match of `run_words` consecutive words is also a leak, as is a full copy of a distinctive item: one with
    at least `least_words` words or `least_bits` of information content, counting its answer if the document has it.

    A task processes `block_bytes` of hashed items at a time. This setting does not affect the results.
    """

    least_words: int = 8
    verbatim_share: float = 0.9
    paraphrase_share: float = 0.6
    cosine_slack: float = 0.6
    run_words: int = 13
    least_bits: float = 48.0
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if min(self.least_words, self.run_words, self.block_bytes) < 1:
            raise ValueError("least_words, run_words and block_bytes must be positive")


def classify_items(
    texts: Words, answers: Words, frequencies: WordFrequencies, rules: LeakRules
) -> np.ndarray:
    """Return each item's category as an index into `ITEM_CATEGORIES`."""
    text_bits, answer_bits = (
        frequencies.bits_per_text(words) for words in (texts, answers)
    )
    is_distinctive = (texts.counts >= rules.least_words) | (
        text_bits >= rules.least_bits
    )
    is_distinctive_with_answer = (
        texts.counts + answers.counts >= rules.least_words
    ) | (text_bits + answer_bits >= rules.least_bits)
    return np.select(
        [texts.counts == 0, is_distinctive, is_distinctive_with_answer],
        [_TOO_COMMON, _TELLING, _NEEDS_ANSWER],
        _TOO_COMMON,
    )


def batch_lcs_lengths(matches: np.ndarray) -> np.ndarray:
    """Compute LCS lengths for a batch of pairs using the bit-parallel algorithm of Crochemore et al. (2001).

    Bit `i` of `matches[pair, j]` is set if word `i` of the pair's first text equals word `j` of its second.
    """
    unmatched = np.full(len(matches), np.iinfo(matches.dtype).max, matches.dtype)
    for match_mask in np.ascontiguousarray(matches.T):
        matched = unmatched & match_mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched)


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis (at most 64 flags) into a uint64 bitmask."""
    packed = np.zeros((*flags.shape[:-1], 8), np.uint8)
    packed[..., : -(-flags.shape[-1] // 8)] = np.packbits(
        flags, axis=-1, bitorder="little"
    )
    return packed.view("<u8")[..., 0]


class _NgramIndex:
    """Index of all `size`-word n-grams in the selected items, bucketed by hash prefix."""

    def __init__(
        self, texts: Words, passages: Passages, is_selected: np.ndarray, size: int
    ) -> None:
        ngrams = texts.ngrams(size)
        positions = np.flatnonzero(is_selected[ngrams.owners])
        positions = positions[np.argsort(ngrams.hashes[positions])]
        self._size = size
        self._hashes = ngrams.hashes[positions]
        self._passages = passages.at(positions, ngrams)
        self._bits = min(len(positions).bit_length() + 6, 22)
        self._bounds = counts_to_offsets(
            np.bincount(self._slots(self._hashes), minlength=1 << self._bits)
        ).astype(np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def found_in(self, words: Words, passages: Passages) -> Iterator[_Pairs]:
        """Yield batches of (document passage, item passage) pairs in which the same n-gram starts."""
        ngrams = words.ngrams(self._size)
        buckets = self._slots(ngrams.hashes)
        counts = self._bounds[1:][buckets] - self._bounds[buckets]
        bucket_hits = np.flatnonzero(counts)
        batch_ids = (
            np.cumsum(counts[bucket_hits], dtype=np.int64) // _OCCURRENCE_BATCH_SIZE
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(bucket_hits)]
        ):
            batch = bucket_hits[start:stop]
            positions = np.repeat(batch, counts[batch])
            entries = concat_ranges(self._bounds[buckets[batch]], counts[batch])
            is_equal = ngrams.hashes[positions] == self._hashes[entries]
            pairs = np.unique(
                passages.at(positions[is_equal], ngrams) << 32
                | self._passages[entries[is_equal]]
            )
            yield from _batch_candidates(*np.divmod(pairs, 1 << 32))


def _batch_candidates(
    doc_passage_ids: np.ndarray, item_passage_ids: np.ndarray
) -> Iterator[_Pairs]:
    for start in range(0, len(doc_passage_ids), _CANDIDATE_BATCH_SIZE):
        yield doc_passage_ids[start : start + _CANDIDATE_BATCH_SIZE], item_passage_ids[
            start : start + _CANDIDATE_BATCH_SIZE
        ]


def _prefilter_indices(words: np.ndarray, passage_ids: np.ndarray) -> np.ndarray:
    return passage_ids[:, None] << _PREFILTER_BITS | (
        words >> np.uint64(64 - _PREFILTER_BITS)
    ).view(np.int64)


class ItemIndex:
    """Passage index over benchmark `items`, each with an item_id and hashed `words` and `answer`."""

    def __init__(self, items: pa.Table, space: LatentSpace, rules: LeakRules) -> None:
        texts, self._answers = (
            Words.from_lists(items[name].combine_chunks())
            for name in ("words", "answer")
        )
        passages = Passages.of(texts, space.lsa)
        self._space = space
        self._rules = rules
        self._item_ids = items["item_id"].combine_chunks()
        self._words = passages.words(np.arange(len(passages.firsts)))
        self._items = passages.owners
        self._lengths = np.count_nonzero(self._words, axis=1)
        rarity_ranks = np.argsort(
            np.argsort(
                -space.rarity.bits(self._words) * (self._words != 0), kind="stable"
            )
        )
        self._rare_words = pack_bits(2 * rarity_ranks < self._lengths[:, None])

        self._sieves = np.zeros(
            len(self._words) << _PREFILTER_BITS,
            np.min_scalar_type(1 << self._words.shape[1] - 1),
        )
        for position, buckets in enumerate(
            _prefilter_indices(self._words, np.arange(len(self._words))).T
        ):
            self._sieves[buckets[position < self._lengths]] |= 1 << position
        self._vectors = space.embed(passages)
        self._needed = min_lcs = np.maximum(
            rules.least_words, rules.paraphrase_share * self._lengths
        )
        min_cosines = min_lcs / np.sqrt(self._lengths * self._words.shape[1])
        self._least_cosines = np.where(
            min_lcs <= self._lengths, rules.cosine_slack * min_cosines, np.inf
        ).astype(np.float32)

        self._standings = classify_items(texts, self._answers, space.rarity, rules)
        sizes = np.minimum(texts.counts, rules.run_words) * (
            self._standings != _TOO_COMMON
        )
        self._excerpts = [
            _NgramIndex(texts, passages, sizes == size, size)
            for size in np.unique(sizes[sizes > 0])
        ]

    def leaks(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best passage's cosine, share and has_answer for each document `key` and item in its `text`."""
        words = tokenize_multilingual(documents["text"]).hashed()
        # With half the stride, some document passage covers at least 7/8 of any copied item passage.
        passages = Passages.of(words, self._space.lsa, fineness=2)
        vectors = self._space.embed(passages)
        best_matches = {}

        @cache
        def contains_answer(doc_idx: int, item_idx: int) -> bool:
            return self._answers.of(item_idx).tobytes() in words.of(doc_idx).tobytes()

        cosine_candidates = zip(
            (self._sieved(passages, *pairs) for pairs in self._alike(vectors)),
            repeat(False),
        )
        ngram_candidates = zip(
            chain(*(index.found_in(words, passages) for index in self._excerpts)),
            repeat(True),
        )
        for (doc_passage_ids, item_passage_ids), is_ngram_match in chain(
            cosine_candidates, ngram_candidates
        ):
            if not len(doc_passage_ids):
                continue
            share, meets_threshold, has_rare_words = self._compare(
                passages.words(doc_passage_ids, with_margins=True), item_passage_ids
            )
            for hit in np.flatnonzero(is_ngram_match | meets_threshold):
                pair = doc_idx, item_idx = (
                    passages.owners[doc_passage_ids[hit]],
                    self._items[item_passage_ids[hit]],
                )
                has_answer = (
                    contains_answer(*pair)
                    if len(self._answers.of(item_idx))
                    else has_rare_words[hit]
                )
                is_verbatim_leak = (
                    self._standings[item_idx] == _TELLING
                    if is_ngram_match
                    else share[hit] >= self._rules.verbatim_share
                )
                if is_verbatim_leak or has_answer:
                    cosine = (
                        vectors[doc_passage_ids[hit]]
                        @ self._vectors[item_passage_ids[hit]]
                    )
                    best_matches[pair] = max(
                        best_matches.get(pair, ()), (share[hit], cosine, has_answer)
                    )
        doc_idx, item_idx = np.array(list(best_matches), np.int64).reshape(-1, 2).T
        share, cosine, has_answer = (
            np.array(list(best_matches.values()), np.float64).reshape(-1, 3).T
        )
        columns = (
            documents["key"].take(doc_idx),
            self._item_ids.take(item_idx),
            cosine,
            share,
            has_answer > 0,
        )
        return pa.record_batch(
            dict(zip(("key", "item_id", "cosine", "share", "has_answer"), columns))
        )

    def _alike(self, vectors: np.ndarray) -> Iterator[_Pairs]:
        """Yield batches of passage pairs that meet the cosine similarity threshold."""
        num_item_passages = max(len(self._vectors), 1)
        pending = []
        batch_size = max(_COSINE_BATCH_SIZE // num_item_passages, 64)
        for start in range(0, len(vectors), batch_size):
            cosines = vectors[start : start + batch_size] @ self._vectors.T
            pending.append(
                start * num_item_passages
                + np.flatnonzero(cosines >= self._least_cosines)
            )
            if sum(
                map(len, pending)
            ) >= _CANDIDATE_BATCH_SIZE or start + batch_size >= len(vectors):
                yield from _batch_candidates(
                    *np.divmod(np.concatenate(pending), num_item_passages)
                )
                pending = []

    def _sieved(
        self,
        passages: Passages,
        doc_passage_ids: np.ndarray,
        item_passage_ids: np.ndarray,
    ) -> _Pairs:
        """Filter out pairs whose LCS is too short even when words with the same hash prefix are treated as equal."""
        matches = self._sieves.take(
            _prefilter_indices(
                passages.words(doc_passage_ids, with_margins=True), item_passage_ids
            )
        )
        may_match = batch_lcs_lengths(matches) >= np.floor(
            self._needed[item_passage_ids]
        )
        return doc_passage_ids[may_match], item_passage_ids[may_match]

    def _compare(
        self, spans: np.ndarray, item_passage_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compare each document span with its item passage.

        Returns the share of the passage covered by the LCS, whether the LCS meets the paraphrase thresholds, and
        whether the span contains at least half of the passage's rare words.
        """
        matches = pack_bits(
            spans[:, :, None] == self._words[item_passage_ids][:, None, :]
        )
        matches &= pack_bits(self._words[item_passage_ids] != 0)[:, None]
        lcs_lengths = batch_lcs_lengths(matches)
        rare_masks = self._rare_words[item_passage_ids]
        share = lcs_lengths / self._lengths[item_passage_ids]
        meets_threshold = (lcs_lengths >= self._rules.least_words) & (
            share >= self._rules.paraphrase_share
        )
        return (
            share,
            meets_threshold,
            2 * np.bitwise_count(np.bitwise_or.reduce(matches, 1) & rare_masks)
            >= np.bitwise_count(rare_masks),
        )
