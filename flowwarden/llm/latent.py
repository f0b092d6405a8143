"""Latent semantic analysis of passages: hashed TF-IDF, reduced by a distributed randomised SVD.

The passage matrix A is never materialised. Each pass over the texts rebuilds its rows inside the tasks and returns only
fixed-size sums, so neither the per-task shuffle nor the data collected to the driver grows with the corpus.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from flowwarden.llm.sums import sum_over_texts
from flowwarden.llm.words import (
    Words,
    counts_to_offsets,
    tokenize_multilingual,
    concat_ranges,
)

# Number of rows gathered per batch, sized to fit in the CPU cache.
_GATHER_BATCH_ROWS = 512
# Fan-in of the tree reduction that sums the rows of each term.
_FAN_IN = 8
# A dimension shared by at most this many passages may represent a single text, so it is never damped.
_OVERLAPPING_PASSAGES = 3
_MAX_DAMPING = 4
# Lower bound on the IDF, so that dividing by it is safe even for a term that occurs in every passage.
_MIN_IDF = 0.1
# Number of leading hash bits used to bucket words for frequency counts.
_FREQUENCY_HASH_BITS = 16


@dataclass(frozen=True)
class LsaConfig:
    """Passages are sliding windows of 2 * `step_words` words with a stride of `step_words`. Signed feature hashing maps
    words to 2^`hash_bits` terms, which are reduced to `rank` dimensions. `passes` after the first are power iterations.
    """

    step_words: int = 16
    hash_bits: int = 11
    rank: int = 128
    oversampling: int = 16
    passes: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            self.step_words in range(2, 33, 2)
            and 1 <= self.hash_bits <= 15
            and self.passes >= 1
        ):
            raise ValueError(
                "step_words must be even and at most 32, hash_bits from 1 to 15, and passes at least 1"
            )


@dataclass(frozen=True)
class WordFrequencies:
    """Word occurrence counts for a corpus, bucketed by hash."""

    counts: np.ndarray

    @staticmethod
    def count(words: Words) -> np.ndarray:
        """Count the words per hash bucket for a batch of texts. Batch counts sum to the corpus `counts`."""
        return np.bincount(
            (words.hashes >> np.uint64(64 - _FREQUENCY_HASH_BITS)).view(np.int64),
            minlength=1 << _FREQUENCY_HASH_BITS,
        )

    @property
    def words(self) -> float:
        """The total number of words in the corpus."""
        return self.counts.sum()

    def bits(self, hashes: np.ndarray) -> np.ndarray:
        """Return the information content of each word in bits. Rarer words score higher."""
        return np.log2(
            (self.words + len(self.counts))
            / (self.counts[hashes >> np.uint64(64 - _FREQUENCY_HASH_BITS)] + 1)
        )

    def bits_per_text(self, words: Words) -> np.ndarray:
        """Return the total information content of each text in bits."""
        return np.bincount(
            words.owners, self.bits(words.hashes), len(words.counts)
        ).astype(np.float64)


def count_word_frequencies(texts: DataFrame) -> WordFrequencies:
    """Count word frequencies over the `text` column."""
    return WordFrequencies(
        _sum_over_words(texts, WordFrequencies.count, (1 << _FREQUENCY_HASH_BITS,))
    )


@dataclass(frozen=True)
class Passages:
    """Texts split into zero-padded `blocks` of word hashes, with half a passage of padding around each text.

    Passage `p` covers `span` blocks starting at `firsts[p]` and belongs to text `owners[p]`. `terms` holds each block's
    distinct terms, encoded as 2 * term + sign bit; 0 is padding. A term is therefore counted at most once per block.
    """

    blocks: np.ndarray
    terms: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    span: int

    @classmethod
    def of(cls, words: Words, config: LsaConfig, fineness: int = 1) -> "Passages":
        """Build passages that cover every word of every text, with `fineness` passages starting per step."""
        step = config.step_words // fineness
        span = 2 * fineness
        block_counts = -(-words.counts // step)
        block_offsets = fineness + counts_to_offsets(
            np.maximum(block_counts, span) + fineness
        )
        blocks = np.zeros((block_offsets[-1], step), np.uint64)
        blocks.ravel()[
            concat_ranges(block_offsets[:-1] * step, words.counts)
        ] = words.hashes
        terms = np.sort(
            (blocks >> np.uint64(63 - config.hash_bits)).astype(np.uint16), axis=1
        )
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        counts = np.maximum(block_counts - span + 1, block_counts > 0)
        return cls(
            blocks,
            terms,
            concat_ranges(block_offsets[:-1], counts),
            np.repeat(np.arange(len(counts)), counts),
            span,
        )

    def words(
        self, passage_indices: np.ndarray, with_margins: bool = False
    ) -> np.ndarray:
        """Return one row of word hashes per passage, optionally with half a passage of context on each side."""
        margin = self.span // 2 * with_margins
        selected_blocks = self.blocks[
            self.firsts[passage_indices, None] + np.arange(-margin, self.span + margin)
        ]
        return selected_blocks.reshape(
            len(passage_indices), selected_blocks.shape[1] * selected_blocks.shape[2]
        )

    def at(self, positions: np.ndarray, ngrams: Words) -> np.ndarray:
        """Return the last passage containing each selected n-gram's first word. `ngrams` must be from the same texts."""
        text_indices = np.searchsorted(ngrams.bounds, positions, "right") - 1
        start, stop = (
            np.searchsorted(self.owners, text_indices, side)
            for side in ("left", "right")
        )
        return np.minimum(
            start + (positions - ngrams.bounds[text_indices]) // self.blocks.shape[1],
            stop - 1,
        )

    def times(self, signed_matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage term-count matrix by a matrix from `expand_signed_terms`."""
        block_sums = _sum_rows_by_group(signed_matrix, self.terms)
        return _sum_rows_by_group(
            block_sums, self.firsts[:, None] + np.arange(self.span)
        )

    def transposed_times(self, matrix: np.ndarray, term_count: int) -> np.ndarray:
        """Multiply the transposed signed term-count matrix by a matrix with one row per passage."""
        passage_by_start = np.zeros(len(self.terms), np.int64)
        passage_by_start[self.firsts] = 1 + np.arange(len(self.firsts))
        passages_by_block = np.column_stack(
            [np.roll(passage_by_start, offset) for offset in range(self.span)]
        )
        rows = _sum_rows_by_group(np.insert(matrix, 0, 0, axis=0), passages_by_block)
        counts = np.bincount(self.terms.ravel(), minlength=2 * term_count)
        row_indices = (
            np.argsort(self.terms, axis=None, kind="stable")[counts[0] :]
            // self.terms.shape[1]
        )
        # Row 0 is all zeros and stays zero in every round: it represents term 0 and pads the last group of other terms.
        row_indices, counts[0] = np.append(0, row_indices), 1
        while (counts != 1).any():
            group_counts = np.maximum(-(-counts // _FAN_IN), 1)
            groups = np.zeros((group_counts.sum(), _FAN_IN), np.int64)
            groups.ravel()[
                concat_ranges(counts_to_offsets(group_counts)[:-1] * _FAN_IN, counts)
            ] = row_indices
            rows = _sum_rows_by_group(rows, groups)
            row_indices = np.arange(len(groups))
            counts = group_counts
        return rows[row_indices[0::2]] - rows[row_indices[1::2]]


def expand_signed_terms(matrix: np.ndarray) -> np.ndarray:
    """Expand a matrix from one row per term to one row per (term, sign) pair, with the padding row zeroed."""
    signed_matrix = (
        np.stack((matrix, -matrix), axis=1)
        .reshape(-1, matrix.shape[1])
        .astype(np.float32)
    )
    signed_matrix[0] = 0
    return signed_matrix


def _sum_rows_by_group(rows: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sum the rows selected by each group of row indices."""
    sums = np.empty((len(groups), rows.shape[1]), rows.dtype)
    batch_size = _GATHER_BATCH_ROWS // groups.shape[1]
    for start in range(0, len(groups), batch_size):
        np.add.reduce(
            rows.take(groups[start : start + batch_size].T, axis=0),
            out=sums[start : start + batch_size],
        )
    return sums


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the IDF of each term, and the leading right singular vectors as columns.

    `rarity` holds the word frequencies of the first corpus used to fit the model.
    """

    lsa: LsaConfig
    idf: np.ndarray
    components: np.ndarray
    singular_values: np.ndarray
    rarity: WordFrequencies

    @cached_property
    def _projection(self) -> np.ndarray:
        """The projection, quantised to int16 to halve memory reads and scaled so that passage sums cannot overflow."""
        signed_matrix = expand_signed_terms(self.idf[:, None] * self.components)
        int16_max = np.iinfo(np.int16).max
        return np.rint(
            signed_matrix
            * (
                int16_max
                // (2 * self.lsa.step_words)
                / (np.abs(signed_matrix).max() or 1)
            )
        ).astype(np.int16)

    def embed(self, passages: Passages) -> np.ndarray:
        """Embed passages as unit vectors, so that dot products are cosine similarities."""
        vectors = passages.times(self._projection).astype(np.float32)
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[
            :, None
        ]
        return vectors

    def telling_apart(self, texts: DataFrame) -> "LatentSpace":
        """Return a copy that damps dimensions shared by many passages of `texts`, such as those for their language."""

        def sum_squared_embeddings(words: Words) -> np.ndarray:
            return (self.embed(Passages.of(words, self.lsa)) ** 2).sum(axis=0)

        energy = _sum_over_words(
            texts, sum_squared_embeddings, self.singular_values.shape
        )
        baseline = max(np.median(energy), _OVERLAPPING_PASSAGES)
        return replace(
            self,
            components=self.components
            / np.sqrt(energy / baseline).clip(1, _MAX_DAMPING),
        )


def fit_latent_space(
    corpora: Sequence[DataFrame], config: LsaConfig = LsaConfig()
) -> LatentSpace:
    """Fit a truncated SVD to the TF-IDF passages of the `text` columns, weighting corpora equally regardless of size.

    A^T A is applied to a random basis, and its leading eigenvectors are recovered from that sketch by the Nystrom
    method (Halko, Martinsson and Tropp 2011; Tropp et al. 2017) without another pass. Document frequencies need no extra
    pass either: raw counts times a random basis equal TF-IDF times that basis divided by the IDF, which is still random.
    """
    term_count = 1 << config.hash_bits
    probes = np.random.default_rng(config.seed).standard_normal(
        (term_count, min(config.rank + config.oversampling, term_count))
    )
    products, block_counts, word_counts = _gram_pass(corpora, config, probes)
    # Floor the corpus size: if a few passages got the weight of a full corpus, each would dominate the fit.
    corpus_sizes = np.maximum(block_counts[:, -1], 4 * config.rank)
    # Take the maximum IDF across corpora, so that a text is not downweighted just because one corpus repeats it.
    idf = (
        np.log((corpus_sizes[:, None] + 2) / (block_counts[:, :-1] + 1))
        .max(axis=0)
        .clip(_MIN_IDF)
        .astype(np.float32)
    )

    basis, r_factor = np.linalg.qr(probes / idf[:, None])
    sketch = (
        idf[:, None]
        * np.tensordot(1 / corpus_sizes, products, 1)
        @ np.linalg.inv(r_factor)
    )
    for _ in range(config.passes - 1):
        basis = np.linalg.qr(sketch).Q
        sketch = idf[:, None] * np.tensordot(
            1 / corpus_sizes, _gram_pass(corpora, config, idf[:, None] * basis)[0], 1
        )
    # The shift keeps the core positive definite when the passages span fewer dimensions than the sketch has.
    shift = 1e-5 * (np.linalg.norm(sketch, 2) or 1)
    sketch += shift * basis
    core = basis.T @ sketch
    vectors, values, _ = np.linalg.svd(
        np.linalg.solve(np.linalg.cholesky((core + core.T) / 2), sketch.T).T, False
    )
    singular_values = np.sqrt(np.maximum(values[: config.rank] ** 2 - shift, 0))
    return LatentSpace(
        config,
        idf,
        vectors[:, : config.rank].astype(np.float32),
        singular_values,
        WordFrequencies(word_counts[0]),
    )


def _gram_pass(
    corpora: Sequence[DataFrame], config: LsaConfig, matrix: np.ndarray
) -> list[np.ndarray]:
    """Compute three aggregates per corpus: C^T C times `matrix`, where C holds the raw passage term counts; the number
    of blocks containing each term, followed by the total block count; and the `WordFrequencies` counts.
    """
    signed_matrix = expand_signed_terms(matrix)

    def compute_partial_sums(words: Words) -> np.ndarray:
        passages = Passages.of(words, config)
        product = passages.transposed_times(passages.times(signed_matrix), len(matrix))
        term_counts = np.bincount(passages.terms.ravel(), minlength=len(signed_matrix))
        term_counts[0], block_count = 0, np.count_nonzero(passages.blocks[:, 0])
        return np.concatenate(
            (
                product.ravel(),
                term_counts[0::2] + term_counts[1::2],
                [block_count],
                WordFrequencies.count(words),
            )
        )

    end_offsets = np.cumsum([matrix.size, len(matrix) + 1, 1 << _FREQUENCY_HASH_BITS])
    sums = np.array(
        [
            _sum_over_words(texts, compute_partial_sums, (end_offsets[-1],))
            for texts in corpora
        ]
    )
    products, *counts = np.hsplit(sums, end_offsets[:-1])
    return [products.reshape(-1, *matrix.shape), *counts]


def _sum_over_words(
    texts: DataFrame, map_fn: Callable[[Words], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    return sum_over_texts(
        texts, lambda chunk: map_fn(tokenize_multilingual(chunk).hashed()), shape
    )
