"""Format conversations as training sequences: rendered text, token ids and a loss mask aligned by offsets.

A turn is rendered as `<|im_start|>role<|im_sep|>text<|im_end|>`. Each marker is a single special token, so no token
crosses a message boundary and the mask can cover exactly the assistant's text.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from flowwarden.llm.tables import read_corpus
from flowwarden.llm.vocabulary import Encoder, Tokens, Vocabulary
from flowwarden.llm.words import counts_to_offsets, get_chunk_slices
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordering import with_running_aggregates
from flowwarden.session import arrow_schema, broadcast_value
from flowwarden.sources.tables import DataLocation

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
MARKERS = ("<|endoftext|>", START, SEPARATOR, END)

_TURN = re.compile(
    f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL
)
_ESCAPED = re.compile(r"<\\(\\*+\|)")
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_tokens long, loss_tokens long"
)


@dataclass(frozen=True)
class ChatFormat:
    """Chat formatting options. The loss mask covers `trained_roles` text, plus its end markers if `train_on_end`.

    A conversation that renders to more than `part_chars` characters is split into parts of about that length.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False
    part_chars: int = 1_000_000


def escape(text: Column) -> Column:
    r"""Insert an extra backslash into each `<|`, `<\|`, `<\\|` and so on, to prevent special token injection."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: str) -> str:
    """Reverse `escape` to recover the original text."""
    return _ESCAPED.sub(r"<\1", text)


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into unescaped (role, text) pairs."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(rendered)]


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, form: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render, tokenize and build loss masks for the conversations in `turns` (conv_id, turn, role, text).

    Returns conv_id, part, is_whole, text, input_ids and loss_mask. Most conversations produce a single row.
    Very long ones are split at turn boundaries so no task has to hold one in memory; concatenating the rows in
    `part` order gives exactly the text, tokens and mask of the full conversation.

    Rows are ordered by turn (nulls last), with ties broken by role and rendered text. Duplicate rows are separate
    turns. A null role or text is treated as empty, and rows with a null conv_id form one conversation. Empty input
    produces no rows, and other columns are ignored.
    """
    get_vocabulary = broadcast_value(turns.sparkSession, vocabulary)

    @arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = Encoder(get_vocabulary(), MARKERS)
        for texts, layouts in batches:
            for chunk_slice in get_chunk_slices(texts):
                tokens = encoder.encode(texts[chunk_slice].to_pylist())
                columns = (
                    tokens.ids,
                    _build_loss_mask(tokens, layouts[chunk_slice].flatten()),
                )
                list_arrays = [
                    pa.ListArray.from_arrays(tokens.bounds, values)
                    for values in columns
                ]
                yield pa.StructArray.from_arrays(
                    list_arrays, ["input_ids", "loss_mask"]
                )

    parts_df = _parts(_render_turns(turns, form), form)
    parts_df = parts_df.withColumns(
        {"text": array_join("turns.rendered", ""), "layout": col("turns.layout")}
    )
    encoded_df = parts_df.withColumn("encoded", encode("text", "layout"))
    return encoded_df.select("key.conv_id", "part", "is_whole", "text", "encoded.*")


def _render_turns(turns: DataFrame, form: ChatFormat) -> DataFrame:
    """Render each turn into a struct that sorts in conversation order and includes the offsets of its loss span."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    header = concat(lit(START), escape(role), lit(SEPARATOR))
    rendered = concat(header, escape(text), lit(END))
    trained_end = length(rendered) - (0 if form.train_on_end else len(END))
    loss_end = when(role.isin(*form.trained_roles), trained_end).otherwise(
        length(header)
    )
    layout = struct(
        length(rendered).alias("chars"),
        length(header).alias("start"),
        loss_end.alias("end"),
    )
    sort_keys = (isnull("turn").alias("is_unnumbered"), "turn", role.alias("role"))
    turn = struct(*sort_keys, rendered.alias("rendered"), layout.alias("layout"))
    return turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        turn.alias("turn"),
    )


def _parts(turns: DataFrame, form: ChatFormat) -> DataFrame:
    """Collect sorted `turns` into one row per conversation, or one row per part for oversized conversations."""
    chars = col("turn.layout.chars")
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    lengths_df = turns.groupBy("key").agg(F.sum(chars).alias("chars"))
    oversized_df = broadcast_if_small(
        lengths_df.where(col("chars") > form.part_chars).select("key")
    )
    unsplit_df = (
        turns.join(oversized_df, "key", "left_anti").groupBy("key").agg(sorted_turns)
    )
    unsplit_df = unsplit_df.withColumns(
        {"part": lit(0).cast("long"), "is_whole": lit(True)}
    )
    if oversized_df.isEmpty():
        return unsplit_df
    offsets_df = with_running_aggregates(
        turns.join(oversized_df, "key", "left_semi"),
        ["key"],
        ["turn"],
        reached=(F.sum, chars.cast("long")),
    )
    parts_df = offsets_df.groupBy(
        "key", floor((col("reached") - chars) / form.part_chars).alias("part")
    ).agg(sorted_turns)
    return unsplit_df.unionByName(parts_df.withColumn("is_whole", lit(False)))


def _build_loss_mask(tokens: Tokens, layouts: pa.StructArray) -> np.ndarray:
    """Flag tokens that overlap a loss span: the first span ending after a token's start must begin before its end."""
    turn_starts = counts_to_offsets(layouts.field("chars").to_numpy())[:-1]
    starts, ends = (
        turn_starts + layouts.field(name).to_numpy() for name in ("start", "end")
    )
    has_loss = starts < ends
    next_span = np.searchsorted(ends[has_loss], tokens.starts, "right")
    return np.append(starts[has_loss], tokens.origins[-1])[next_span] < tokens.ends


def compute_conversation_digests(
    formatted_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Decode and hash the tokens from `format_conversations`, for verifying that no content was lost or injected.

    Returns one row per conversation: n_turns; turns_sha256, over each turn's newline-terminated role and text;
    loss_chars and loss_sha256, over the unescaped text in the loss mask; formatted_chars, n_tokens and loss_tokens.
    Hashing is sequential, so the parts of a split conversation are streamed in order through a single task.
    """
    get_vocabulary = broadcast_value(formatted_df.sparkSession, vocabulary)
    schema = arrow_schema(_DIGEST_SCHEMA)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(get_vocabulary(), MARKERS)
        parts = (part for batch in batches for part in batch.to_struct_array())
        conversations = groupby(parts, lambda part: part["conv_id"].as_py())
        digests = (
            {"conv_id": conv_id, **_compute_digest(group, encoder)}
            for conv_id, group in conversations
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), schema)
            for rows in batched(digests, 4096)
        )

    encoded_df = formatted_df.select(
        "conv_id", "part", "is_whole", "input_ids", "loss_mask"
    )
    split_df = (
        encoded_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        encoded_df.where("is_whole")
        .mapInArrow(compute_digests, _DIGEST_SCHEMA)
        .unionByName(split_df.mapInArrow(compute_digests, _DIGEST_SCHEMA))
    )


def _compute_digest(parts: Iterator[pa.StructScalar], encoder: Encoder) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = np.zeros(5, np.int64)
    for part in parts:
        ids, mask = (
            part[name].values.to_numpy(zero_copy_only=False)
            for name in ("input_ids", "loss_mask")
        )
        rendered = encoder.decode(ids)
        turns = parse_turns(rendered)
        loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        loss_text = "".join(
            unescape(encoder.decode(ids[start:end])) for start, end in loss_spans
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        counts += (len(turns), len(loss_text), len(rendered), len(ids), mask.sum())
    totals = dict(
        zip(
            ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"),
            counts.tolist(),
        )
    )
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def training_conversations(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    rank_file: str | None = None,
    form: ChatFormat = ChatFormat(),
) -> DataFrame:
    """Convert each conversation into rendered text, token ids and a loss mask."""
    return format_conversations(
        read_corpus(spark, data_dir, "conversations"), Vocabulary.load(rank_file), form
    )
