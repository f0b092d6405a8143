"""Count tokens per field or section from a single tokenization of the whole document.

Tokens can span section boundaries, so counts from separately tokenized sections do not sum to the document total.
Instead, token character spans are joined to the sections, and an attribution rule assigns each boundary-crossing
token to exactly one section.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    split,
    struct,
    transform,
    when,
)

from flowwarden.llm.tables import read_corpus
from flowwarden.llm.vocabulary import Encoder, Tokens, Vocabulary
from flowwarden.llm.words import counts_to_offsets, rebatch_by_size, concat_ranges
from flowwarden.session import arrow_schema, ensure_min_partitions, broadcast_value
from flowwarden.sources.tables import DataLocation

ATTRIBUTION_RULES = ("majority", "first", "last")

_RESULT_SCHEMA = (
    "doc_id long, n_chars long, n_tokens long, crossing_tokens long, unattributed_tokens long, "
    "sections array<struct<name: string, start: long, end: long, tokens: long>>"
)


def line_sections(text: Column) -> Column:
    """Build one section per line, including its newline. The first is a `title` and the rest are `paragraph`s."""
    return transform(
        split(text, "\n"),
        lambda line, index: _section(
            when(index == 0, "title").otherwise("paragraph"), F.length(line) + 1
        ),
    )


def concat_fields(*fields: str, separator: str = "\n") -> tuple[Column, Column]:
    """Concatenate string columns and return (text, sections). Each section is a field plus its trailing separator."""
    lengths = [coalesce(F.length(field) + len(separator), lit(0)) for field in fields]
    return concat_ws(separator, *fields), array(
        *map(_section, map(lit, fields), lengths)
    )


def _section(name: Column, length: Column) -> Column:
    return struct(name.alias("name"), length.alias("length"))


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Count the tokens in each row of `documents` (doc_id, text), in total and per section.

    `sections` is an array of (name, length in characters), contiguous from the start of the text, and defaults to one
    section per line. A token that crosses a boundary is attributed to the section containing its `first` character,
    its `last`, or the `majority` of them, with ties going to the earliest section. Returns doc_id, n_chars, n_tokens,
    crossing_tokens, unattributed_tokens (those after the last section) and sections (name, start, end, tokens).

    Null or empty texts have no tokens, and long texts are not truncated. Null `sections` is treated as empty, a null
    or negative length as 0, and sections are clipped to the end of the text. Each input row produces one output row,
    even if its id is null or duplicated. Empty input returns no rows, and other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    broadcast_vocabulary = broadcast_value(documents.sparkSession, vocabulary)
    schema = arrow_schema(_RESULT_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_vocabulary())
        for batch in rebatch_by_size(batches):
            columns = _count_section_tokens(
                encoder.encode(batch["text"].to_pylist()), batch["sections"], rule
            )
            yield pa.record_batch([batch["doc_id"], *columns], schema)

    sections = line_sections(col("text")) if sections is None else sections
    sections = coalesce(
        sections.cast("array<struct<name: string, length: long>>"), array()
    )
    return documents.select(
        col("doc_id").cast("long"), "text", sections.alias("sections")
    ).mapInArrow(count_partition, _RESULT_SCHEMA)


def _count_section_tokens(tokens: Tokens, sections: pa.ListArray, rule: str) -> list:
    """Compute the result columns for a batch. Each document gets an extra interval for text after its last section."""
    flat_sections = sections.flatten()
    section_counts = sections.value_lengths().to_numpy()
    section_offsets = counts_to_offsets(section_counts)
    n_chars = np.diff(tokens.origins)
    doc_idx = np.repeat(np.arange(len(section_counts)), section_counts)
    char_offsets = counts_to_offsets(
        np.clip(
            flat_sections.field("length").fill_null(0).to_numpy(), 0, n_chars[doc_idx]
        )
    )
    starts, ends = np.minimum(
        [char_offsets[:-1], char_offsets[1:]] - char_offsets[section_offsets[doc_idx]],
        n_chars[doc_idx],
    )

    interval_ends = np.insert(
        tokens.origins[doc_idx] + ends, section_offsets[1:], tokens.origins[1:]
    )
    trailing_idx = section_offsets[1:] + np.arange(len(section_counts))
    assignments, is_crossing = _assign_tokens_to_intervals(tokens, interval_ends, rule)
    totals = np.bincount(assignments, minlength=len(interval_ends))
    section_stats = pa.StructArray.from_arrays(
        [flat_sections.field("name"), starts, ends, np.delete(totals, trailing_idx)],
        ["name", "start", "end", "tokens"],
    )
    crossing_counts = np.diff(counts_to_offsets(is_crossing)[tokens.bounds])
    return [
        n_chars,
        np.diff(tokens.bounds),
        crossing_counts,
        totals[trailing_idx],
        pa.ListArray.from_arrays(section_offsets, section_stats),
    ]


def _assign_tokens_to_intervals(
    tokens: Tokens, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Given the `ends` of contiguous intervals, return each token's interval index and whether it crosses a boundary."""
    first = np.searchsorted(ends, tokens.starts, "right")
    last = np.searchsorted(ends, tokens.ends, "left")
    is_crossing = first != last
    if rule == "majority":
        crossing_idx = np.flatnonzero(is_crossing)
        interval_counts = (last - first + 1)[crossing_idx]
        token_idx = np.repeat(crossing_idx, interval_counts)
        interval_idx = concat_ranges(first[crossing_idx], interval_counts)
        overlap_starts = np.maximum(
            tokens.starts[token_idx], np.append(0, ends)[interval_idx]
        )
        overlap = (
            np.minimum(tokens.ends[token_idx], ends[interval_idx]) - overlap_starts
        )
        first[crossing_idx] = interval_idx[
            np.lexsort((interval_idx, -overlap, token_idx))[
                counts_to_offsets(interval_counts)[:-1]
            ]
        ]
    return (last if rule == "last" else first), is_crossing


def section_token_counts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    rank_file: str | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Count the tokens in every document and attribute them to its title and paragraphs."""
    return count_tokens(
        ensure_min_partitions(read_corpus(spark, data_dir, "documents")),
        Vocabulary.load(rank_file),
        rule=rule,
    )
